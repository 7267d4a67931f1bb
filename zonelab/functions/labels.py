"""SQL expressions for label literals, display names and zone ID parsing."""

from collections.abc import Iterable, Mapping

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def quoted(label: str) -> str:
    """Escape and quote a string as a SQL literal."""
    escaped = label.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def label_array(labels: Iterable[str]) -> str:
    """Build an array literal of labels."""
    return f"array({', '.join(map(quoted, labels))})"


def record_array(records: Iterable[Mapping[str, str]]) -> str:
    """Build an array literal with one struct of string fields per record."""
    fields = (
        ", ".join(f"{quoted(v)} AS {name}" for name, v in r.items()) for r in records
    )
    return f"array({', '.join(f'struct({entry})' for entry in fields)})"


def label_position(label: str, order: Iterable[str]) -> str:
    """Return the 1-based index of a label in ``order``, or 0 if it is not found."""
    return f"array_position({label_array(order)}, {label})"


def display_name(label: str, display_names: Mapping[str, str]) -> str:
    """Map a label to its display name, falling back to the label itself."""
    cases = " ".join(
        f"WHEN {quoted(key)} THEN {quoted(name)}" for key, name in display_names.items()
    )
    return f"CASE {label} {cases} ELSE {label} END"


def parse_zone_id(raw_id: str) -> str:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as a 64-bit ID.

    Any other input, such as ``'41.0'``, ``'n/a'`` or a value that overflows, yields null.
    """
    return f"if({raw_id} RLIKE {quoted(_INTEGER_PATTERN)}, try_cast({raw_id} AS bigint), NULL)"
