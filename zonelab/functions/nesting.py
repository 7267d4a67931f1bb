"""Aggregates that collect a small, bounded group into an array or map in deterministic order."""


def ordered_list(item: str, *order_by: str) -> str:
    """Collect a group into an array, sorted ascending by ``order_by`` and then by item."""
    sort_keys = "".join(f"{key} AS key_{index}, " for index, key in enumerate(order_by))
    return f"sort_array(collect_list(struct({sort_keys}{item} AS item))).item"


def ordered_map(key: str, value: str, order_by: str) -> str:
    """Collect a group into a map whose entries serialize in ascending ``order_by`` order."""
    entries = (
        f"collect_list(struct({order_by} AS place, struct({key}, {value}) AS entry))"
    )
    comparator = "(a, b) -> int(a.place > b.place) - int(a.place < b.place)"
    return f"map_from_entries(array_sort({entries}, {comparator}).entry)"
