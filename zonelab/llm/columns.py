"""Column helpers that avoid name collisions between an operator's columns and its input's."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.operators.joins import broadcast_row_limit
from zonelab.runtime import materialize_with_metrics


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    temp_column = unused_column_name(df)
    with_struct = df.withColumn(temp_column, struct)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(id_column: str) -> Column:
    """Build a compact surrogate key shared only by identical rows. It sorts by id, nulls last.

    Operators work on these keys to avoid shuffling the text.
    """
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.struct("*").cast("string")).alias("digest"),
    )


def fetch_rows(df: DataFrame, selected_keys: DataFrame, id_column: str) -> DataFrame:
    """Join each selected ``row_key`` to its row in ``df``, added as the struct column ``row``.

    Identical rows are deduplicated before the shuffle so that they cannot create a hot key.
    """
    keyed = df.select(row_key(id_column).alias("row_key"), F.struct("*").alias("row"))
    return keyed.dropDuplicates(["row_key"]).join(selected_keys, "row_key")


def filter_by_row_keys(
    df: DataFrame, all_keys: DataFrame, selected_keys: DataFrame, id_column: str
) -> DataFrame:
    """Return one row per ``row_key`` in ``selected_keys``; ``all_keys`` covers every row of ``df``.

    If the ids with dropped rows fit in a broadcast, unaffected rows are not shuffled, and only rows
    sharing such an id with a selected row are deduplicated. Otherwise all rows are joined by key.
    """
    flagged = all_keys.selectExpr("row_key.id", "0 AS kept").union(
        selected_keys.selectExpr("row_key.id", "1")
    )
    id_counts = flagged.groupBy("id").agg(
        F.sum("kept").alias("kept"), F.expr("sum(1 - kept) AS rows")
    )
    affected, metrics = materialize_with_metrics(
        id_counts.where("kept < rows OR id IS NULL"),
        ids="count(*)",
        shared="count_if(kept > 0)",
    )
    if metrics["ids"] > broadcast_row_limit(df):
        return fetch_rows(df, selected_keys, id_column).select("row.*")

    source_id = F.col(id_column)
    join_key = unused_column_name(df)
    lookup = affected.withColumnRenamed("id", join_key)
    affected_ids, shared_ids = (
        F.broadcast(ids.select(join_key)) for ids in (lookup, lookup.where("kept > 0"))
    )
    unaffected_rows = df.where(source_id.isNotNull()).join(
        affected_ids, source_id == F.col(join_key), "left_anti"
    )
    if not metrics["shared"]:
        return unaffected_rows
    shared_id_rows = df.join(shared_ids, source_id == F.col(join_key), "left_semi")
    ambiguous_rows = shared_id_rows.union(df.where(source_id.isNull()))
    return unaffected_rows.union(
        fetch_rows(ambiguous_rows, selected_keys, id_column).select("row.*")
    )
