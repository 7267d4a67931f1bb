"""Join a large table to a lookup table on keys that may be low-cardinality and skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.settings import BROADCAST_BYTES

# Conservative size estimate for a row of a few numbers and short strings, even as a Python object.
NARROW_ROW_BYTES = 512


def broadcast_row_limit(df: DataFrame) -> int:
    """Return the maximum number of narrow rows this library may broadcast in ``df``'s session."""
    return BROADCAST_BYTES.value(df.sparkSession) // NARROW_ROW_BYTES


def partition_salt_sql(num_buckets: int = 512) -> str:
    """Return SQL for a salt that spreads a hot key: the partition id modulo ``num_buckets``.

    The salt can separate even identical rows, and is stable across task retries.
    """
    return f"spark_partition_id() % {num_buckets}"


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: float | None = None,
    condition: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join without sending a hot key to a single task.

    Rows match if their join keys ``on`` are equal and they satisfy the optional SQL ``condition``.
    ``lookup_bytes`` is an upper bound on the lookup's size. If omitted, it is estimated by counting
    the lookup's rows and assuming they are narrow.

    A lookup within the broadcast limit is broadcast. A larger one uses a salted join: the lookup is
    replicated once per salt, and each partition of the facts joins one replica.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.count() * NARROW_ROW_BYTES
    lookup_keys = {key: f"_lookup_{key}" for key in on}
    lookup = lookup.withColumnsRenamed(lookup_keys)

    if lookup_bytes <= BROADCAST_BYTES.value(lookup.sparkSession):
        lookup = F.broadcast(lookup)
    else:
        # Use enough salts to split a key with a third of the facts into average-sized partitions.
        num_salts = max(
            int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 3, 2
        )
        facts = facts.selectExpr("*", f"{partition_salt_sql(num_salts)} AS _salt")
        lookup = lookup.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS _copy"
        ).hint("merge")
        lookup_keys["_salt"] = "_copy"

    predicates = [f"{key} = {lookup_key}" for key, lookup_key in lookup_keys.items()]
    join_condition = " AND ".join([*predicates, f"({condition or 'true'})"])
    return facts.join(lookup, F.expr(join_condition), how).drop(
        "_salt", *lookup_keys.values()
    )
