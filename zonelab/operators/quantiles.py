"""Exact quantiles without a global sort or collecting a column's values into one task.

Spark's exact ``percentile`` holds every distinct value in a single buffer. Here each pass builds an
equal-width histogram over the range known to contain a target rank, then narrows the search to the
bin that contains it. Each pass is a scan with a small, fixed-size result, and two or three suffice.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup
from zonelab.runtime import materialize_with_metrics

SLICES = 4096


class Extent(NamedTuple):
    """A column's non-null count, minimum and maximum."""

    n: int
    low: float
    high: float


class _Bracket(NamedTuple):
    column: str
    low: float
    high: float


def exact_quantiles(
    df: DataFrame,
    extents: Mapping[str, Extent],
    probs: Sequence[float],
    slices: int = SLICES,
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles at ``probs`` for each double column in ``extents``."""
    if not all(math.isfinite(extent.high - extent.low) for extent in extents.values()):
        raise ValueError("Quantiles need finite values")

    positions = {
        name: [prob * (n - 1) for prob in probs] for name, (n, _, _) in extents.items()
    }
    # Each search tracks a bracket (value range) and the target rank within that bracket.
    searches = {
        (name, rank): (_Bracket(name, extent.low, extent.high), rank)
        for name, extent in extents.items()
        for pos in positions[name]
        for rank in (math.floor(pos), math.ceil(pos))
    }
    while unresolved := {
        bracket for bracket, _ in searches.values() if bracket.low < bracket.high
    }:
        histograms = _histograms(df, sorted(unresolved), slices)
        for target, (bracket, rank) in searches.items():
            if bracket in unresolved:
                counts, lows, highs = histograms[bracket]
                bin_idx = int(np.searchsorted(np.cumsum(counts), rank, side="right"))
                narrowed = _Bracket(
                    bracket.column, float(lows[bin_idx]), float(highs[bin_idx])
                )
                searches[target] = narrowed, rank - int(counts[:bin_idx].sum())

    def interpolate(name: str, pos: float) -> float:
        lower, upper = (
            searches[name, r][0].low for r in (math.floor(pos), math.ceil(pos))
        )
        return lower + (upper - lower) * (pos % 1)

    return {
        name: [interpolate(name, pos) for pos in positions[name]] for name in extents
    }


def grouped_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    probs: Mapping[str, float],
    slices: int = SLICES,
) -> DataFrame:
    """Compute interpolated quantiles of the SQL expression ``value_expr`` per group.

    ``probs`` maps output column names to probabilities. The search state is itself a DataFrame, so
    this handles any number of groups as well as heavy skew. A null key forms its own group. Null
    values are ignored, and all-null groups are omitted. The input is scanned several times, so it
    must be deterministic.
    """
    if not probs or not all(0 <= prob <= 1 for prob in probs.values()):
        raise ValueError("Give at least one share, and only shares from 0 to 1")
    group_key = f"struct({', '.join(['0 AS _all', *group_cols])}) AS _group"
    values = df.selectExpr(group_key, f"double({value_expr}) AS value").where(
        "value IS NOT NULL"
    )
    searches = (
        values.groupBy("_group")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .withColumn("share", F.explode(F.lit(sorted(set(map(float, probs.values()))))))
        .selectExpr("* EXCEPT (n)", "share * (n - 1) AS place")
        .selectExpr("*", "explode(sequence(floor(place), ceil(place))) AS rank")
    )
    while True:
        searches, metrics = materialize_with_metrics(
            searches,
            infinite="count_if(high - low >= double('inf'))",
            bytes=f"sum(if(low < high, {NARROW_ROW_BYTES} + octet_length(string(_group)), 0))",
        )
        if metrics["infinite"]:
            raise ValueError("Quantiles need finite values")
        if not metrics["bytes"]:
            break
        narrowed = _narrow_brackets(
            searches.where("low < high"), values, slices, metrics["bytes"]
        )
        searches = searches.where("low = high").unionByName(narrowed)

    def interpolate(prob: float) -> str:
        lower, upper = (
            f"{agg}(low) FILTER (WHERE share = {prob}D)" for agg in ("min", "max")
        )
        return f"{lower} + ({upper} - {lower}) * max(place % 1) FILTER (WHERE share = {prob}D)"

    quantiles = (F.expr(interpolate(prob)).alias(name) for name, prob in probs.items())
    return (
        searches.groupBy("_group")
        .agg(*quantiles)
        .select("_group.*", *probs)
        .drop("_all")
    )


def _narrow_brackets(
    searches: DataFrame, values: DataFrame, slices: int, search_bytes: int
) -> DataFrame:
    """Narrow each search's bracket to the histogram bin that contains its target ``rank``."""
    bracket_cols = ["_group", "low", "high"]
    brackets = searches.select(*bracket_cols).distinct()
    in_range = "value >= low AND value <= high"
    histograms = (
        join_lookup(values, brackets, ["_group"], "inner", search_bytes, in_range)
        .groupBy(
            *bracket_cols,
            F.expr(f"floor((value - low) / (high - low) * {slices}) AS slice"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS first"),
            F.expr("max(value) AS last"),
        )
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY _group, low, high ORDER BY slice) - n AS below",
        )
    )
    return (
        searches.join(histograms, bracket_cols)
        .where("below <= rank AND rank < below + n")
        .withColumns(
            {
                "low": F.col("first"),
                "high": F.col("last"),
                "rank": F.expr("rank - below"),
            }
        )
        .select(searches.columns)
    )


def _histograms(
    df: DataFrame, brackets: Sequence[_Bracket], slices: int
) -> dict[_Bracket, tuple[np.ndarray, ...]]:
    """Return the count, minimum and maximum of each bracket's non-empty bins, in bin order."""
    columns = sorted({bracket.column for bracket in brackets})
    entries = ", ".join(
        f"struct({_slice_sql(name, enumerate(brackets), slices)} AS slice, `{name}` AS value)"
        for name in columns
    )
    table = (
        df.selectExpr(f"inline(array({entries}))")
        .where(F.col("slice").isNotNull())
        .groupBy("slice")
        .agg(F.count("*"), F.min("value"), F.max("value"))
        .toArrow()
        .sort_by("slice")
    )
    bin_ids, *bin_stats = (column.to_numpy() for column in table.columns)
    return {
        bracket: tuple(stat[bin_ids // slices == bracket_idx] for stat in bin_stats)
        for bracket_idx, bracket in enumerate(brackets)
    }


def _slice_sql(
    column: str, brackets: Iterable[tuple[int, _Bracket]], slices: int
) -> str:
    """Build the SQL expression for a value's bin ID. Brackets of the same column never overlap."""
    cases = (
        f"""WHEN `{column}` >= {low!r}D AND `{column}` <= {high!r}D THEN {bracket_idx * slices}
            + least(floor((`{column}` - {low!r}D) / {high - low!r}D * {slices}), {slices - 1})"""
        for bracket_idx, (name, low, high) in brackets
        if name == column
    )
    return f"CASE {' '.join(cases)} END"
