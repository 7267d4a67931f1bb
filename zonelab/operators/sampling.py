"""Random sampling for maps and quick estimates.

Each row's random value is a hash of its source file and row index. Duplicate rows are therefore
sampled independently, and the same files produce the same sample regardless of cluster or input
splits.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.operators.joins import join_lookup
from zonelab.runtime import materialize_with_metrics
from zonelab.vocabulary import SEED

SAMPLE_FRACTION = 0.05


def random_per_row(df: DataFrame, seed: int = SEED) -> Column:
    """Return a pseudorandom value in [0, 1) for each row, independent of the row's contents.

    Files are identified by name and size, so moving their directory has no effect. The write UUID
    in Spark's part file names is stripped, so rewriting the same files has no effect either.
    Rows that do not come from a Parquet scan fall back to their position within the partition.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.rand(seed)
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return F.rand(seed)
    name = metadata["file_name"]
    stem = F.when(name.startswith("part-"), F.substring_index(name, "-", 2)).otherwise(
        name
    )
    row_hash = F.xxhash64(
        F.lit(seed), stem, metadata["file_size"], metadata["row_index"]
    )
    return F.shiftrightunsigned(row_hash, 11) / 2.0**53


def seeded_sample(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``."""
    return df.where(random_per_row(df, seed) < fraction)


def capped_sample(
    df: DataFrame,
    fraction: float,
    max_rows: int,
    per: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Sample rows with probability ``fraction``, then randomly downsample to at most ``max_rows``.

    With ``per``, the limit applies to each group. Groups are first prefiltered in parallel to just
    over the limit, so the final ranking task sees about ``max_rows`` rows regardless of input size.
    The margin is ten standard deviations, so in practice the prefilter never leaves too few rows.
    """
    keyed_df = df.withColumns(
        {"_draw": random_per_row(df, seed), "_group": F.struct(F.lit(0), *per)}
    )
    sampled_df, metrics = materialize_with_metrics(
        keyed_df.where(f"_draw < {fraction}D"), rows="count(*)"
    )
    if metrics["rows"] <= max_rows:
        return sampled_df.select(df.columns)

    prefilter_size = max_rows + 10 * math.sqrt(max_rows) + 100
    group_counts = sampled_df.groupBy("_group").agg(F.expr("count(*) AS _drawn"))
    return (
        join_lookup(sampled_df, group_counts, ["_group"])
        .where(f"_draw < {fraction * prefilter_size}D / _drawn")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _group ORDER BY _draw) AS _place"
        )
        .where(f"_place <= {max_rows}")
        .select(df.columns)
    )
