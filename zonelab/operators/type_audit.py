"""Dry-run type conversions before a load to find which values they would keep, alter or lose."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.sources.conversions import OUTCOMES, build_conversions


def count_outcomes(df: DataFrame, schema: str, group_cols: Sequence[str]) -> DataFrame:
    """Count ``values`` by group, target schema ``column_name`` and conversion ``outcome``."""
    outcome_structs = (
        F.struct(F.lit(name).alias("column_name"), conversion.outcome.alias("outcome"))
        for name, conversion in build_conversions(df, schema).items()
    )
    outcomes = df.select(*group_cols, F.inline(F.array(*outcome_structs)))
    return outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("values"))


def audit_report(counts: DataFrame, delivery_keys: Sequence[str]) -> DataFrame:
    """Pivot outcome counts to one row per delivery and column, with one column per outcome.

    ``delivery_ok`` is true if no column in the delivery has a lossy or unreadable value.
    """
    sums = (
        f"sum(if(outcome = '{name}', values, 0)) AS {name}_values" for name in OUTCOMES
    )
    failures = f"sum(lossy_values + unreadable_values) OVER (PARTITION BY {', '.join(delivery_keys)})"
    return (
        counts.groupBy(*delivery_keys, "column_name")
        .agg(F.sum("values").alias("source_rows"), *map(F.expr, sums))
        .selectExpr("*", f"{failures} = 0 AS delivery_ok")
    )


def unconvertible_rows(df: DataFrame, schema: str) -> DataFrame:
    """Return each row that fails conversion to ``schema`` once, with its original values.

    ``problems`` maps the failing columns to their outcomes and overwrites any column of that name.
    """
    entries = (
        F.when(conversion.fails, F.struct(F.lit(name), conversion.outcome))
        for name, conversion in build_conversions(df, schema).items()
    )
    failures = [entry.cast("struct<key: string, value: string>") for entry in entries]
    problems = F.map_from_entries(F.array_compact(F.array(*failures)))
    return df.where(F.coalesce(*failures).isNotNull()).withColumn("problems", problems)
