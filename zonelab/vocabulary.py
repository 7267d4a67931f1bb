"""Constants and defaults shared by all jobs: periods of the day, eras, scopes and contrasts."""

from typing import NamedTuple

# Periods of the day, in chronological order and in dispatch report order.
PERIODS = ("AM_PEAK", "MIDDAY", "PM_PEAK", "NIGHT")
PEAKS_FIRST = ("AM_PEAK", "PM_PEAK", "MIDDAY", "NIGHT")

# Inclusive pickup hour range of each daytime period. Any other hour, or null, maps to night.
PERIOD_HOURS = {"AM_PEAK": (7, 9), "MIDDAY": (10, 15), "PM_PEAK": (16, 19)}
NIGHT = "NIGHT"

# The period whose layout a fleet with fixed zones would use all day.
BASELINE_PERIOD = "AM_PEAK"

# Weekday names, ordered to match Spark's dayofweek values 1 to 7.
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# An era is one fleet in one year. The values are the display labels used on maps.
ERA_LABELS = {
    "yellow_2015": "Yellow '15",
    "green_2015": "Green '15",
    "yellow_2024": "Yellow '24",
    "fhvhv_2019": "FHV '19",
    "fhvhv_2024": "FHV '24",
}

# The only era whose trips have coordinates rather than zone IDs.
POINT_ERA = "yellow_2015"

# Eras are analyzed both city-wide and within the only borough that every fleet serves.
CITY_SCOPE = "all"
CENTRAL_SCOPE = "manhattan"
CENTRAL_BOROUGH = "Manhattan"

# Dispatch zones per layout, candidate zone counts for parameter sweeps, and the shared random seed.
ZONE_COUNT = 20
SWEEP_ZONE_COUNTS = (10, 15, 20, 25)
SEED = 42


class Contrast(NamedTuple):
    """A comparison of two (era, scope) populations that differ in one dimension."""

    contrast: str
    from_era: str
    to_era: str
    from_scope: str = CITY_SCOPE
    to_scope: str = CITY_SCOPE


ERA_CONTRASTS = (
    Contrast("time", "yellow_2015", "yellow_2024"),
    Contrast("mode", "yellow_2024", "fhvhv_2024"),
    Contrast("trend", "fhvhv_2019", "fhvhv_2024"),
)
SCOPE_CONTRAST = Contrast("scope", "fhvhv_2024", "fhvhv_2024", to_scope=CENTRAL_SCOPE)
