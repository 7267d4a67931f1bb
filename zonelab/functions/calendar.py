"""Calendar expressions for wall-clock timestamps, all independent of the session time zone."""

from collections.abc import Mapping

from zonelab.functions.labels import label_array, quoted
from zonelab.vocabulary import NIGHT, PERIOD_HOURS, WEEKDAY_NAMES


def time_period_of(
    hour: str, period_hours: Mapping[str, tuple[int, int]] = PERIOD_HOURS
) -> str:
    """Map an hour to its time period. Unmapped and null hours default to ``NIGHT``."""
    period_by_hour = [NIGHT] * 24
    for period, (first_hour, last_hour) in period_hours.items():
        period_by_hour[first_hour : last_hour + 1] = [period] * (
            last_hour - first_hour + 1
        )
    return f"coalesce(get({label_array(period_by_hour)}, int({hour})), {quoted(NIGHT)})"


def day_type(day_of_week: str) -> str:
    """Map a day number from 1 (Sunday) to 7 to ``WEEKEND`` or ``WEEKDAY``, preserving nulls."""
    day_types = ["WEEKEND", *["WEEKDAY"] * 5, "WEEKEND"]
    return f"get({label_array(day_types)}, int({day_of_week}) - 1)"


def weekday_name(day_of_week: str) -> str:
    """Return the three-letter name for a day number from 1 (Sunday) to 7."""
    return f"get({label_array(WEEKDAY_NAMES)}, int({day_of_week}) - 1)"


def in_year(timestamp: str, year: int) -> str:
    """Build a range predicate for timestamps in ``year``, avoiding per-row calendar arithmetic."""
    start, end = (
        f"TIMESTAMP_NTZ '{boundary_year:04d}-01-01'"
        for boundary_year in (year, year + 1)
    )
    return f"({timestamp} >= {start} AND {timestamp} < {end})"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps in a DST gap.
    """
    return f"(cast(date({timestamp}) AS timestamp_ntz) + hour({timestamp}) * INTERVAL 1 HOUR)"


def week_start(timestamp: str) -> str:
    """Return the Monday on or before the timestamp's date."""
    return f"trunc(date({timestamp}), 'week')"
