"""Tests for exact statistics, approximate statistics and sampling."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import town
from tests.comparing import run_sql
from zonelab.operators.profiling import approx_quartiles, describe, histogram
from zonelab.operators.quantiles import Extent, exact_quantiles
from zonelab.operators.sampling import capped_sample, seeded_sample
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans import exploration, grid, trips


@pytest.fixture(scope="module")
def clean_trips(data_dir):
    return run_sql(data_dir, build_standalone_sql("trip_cells")).to_pandas()


def is_plausible_count(count: int, expected: float) -> bool:
    return abs(count - expected) <= 5 * math.sqrt(expected)


def is_drawn_from(sample, population) -> bool:
    """Return True if no row occurs more often in the sample than in the population."""
    return Counter(sample.collect()) <= Counter(
        population.select(sample.columns).collect()
    )


def test_quantiles_are_exact_for_long_tails_ties_and_adjacent_doubles(frame):
    rng = np.random.default_rng(5)
    columns = {
        "tail": rng.lognormal(0, 4, 601) * rng.choice([-1, 1], 601),
        "ties": np.where(rng.random(601) < 1 / 3, 0.5, rng.random(601)),
        "tight": 40.75 + rng.integers(0, 50, 601) * math.ulp(40.75),
    }
    df = frame("tail double, ties double, tight double", zip(*columns.values()))
    extents = {
        name: Extent(len(v), float(v.min()), float(v.max()))
        for name, v in columns.items()
    }
    probabilities = [0, 0.25, 0.333, 0.5, 1]
    for name, result in exact_quantiles(df, extents, probabilities, slices=32).items():
        assert result == pytest.approx(
            np.quantile(columns[name], probabilities), rel=1e-15, abs=0
        )


def test_describe_skips_nulls_and_nans(frame):
    df = frame("one double, none bigint", [(3.0, None), (None, None), (math.nan, None)])
    assert [tuple(row) for row in describe(df, ["one", "none"]).collect()] == [
        ("one", 1, 3, None, 3, 3, 3, 3, 3),
        ("none", 0, *[None] * 7),
    ]


def test_describe_rejects_infinite_values(frame):
    with pytest.raises(ValueError, match="finite"):
        describe(frame("v double", [(1.0,), (math.inf,)]), ["v"])


def test_histogram_of_constant_column_spans_one_unit(frame):
    bins = sorted(
        histogram(frame("v double", [(2.0,)] * 3 + [(None,)]), "v", bins=2).collect()
    )
    assert [tuple(row) for row in bins] == [(0, 1.5, 2.0, 0), (1, 2.0, 2.5, 3)]


def test_approx_quartiles_are_input_values_within_rank_error(
    spark, data_dir, clean_trips
):
    rows = exploration.approx_trip_quantiles(spark, data_dir).collect()
    groups = {"ALL": clean_trips, **dict(list(clean_trips.groupby("time_period")))}
    assert len({row[:3] for row in rows}) == len(rows) == len(groups) * 2 * 3
    for row in rows:
        values = groups[row.time_period][row.column_name]
        assert row.n == len(values)
        assert (values == row.estimate).any()
        assert (values < row.estimate).mean() <= row.pct / 100 + 0.001
        assert (values <= row.estimate).mean() >= row.pct / 100 - 0.001


def test_merging_many_full_sketches_preserves_rank_error_bound(spark):
    ranks = spark.range(0, 3_000_000, 1, 24).selectExpr(
        "string(id % 2) time_period", "id / 3e6 v"
    )
    rows = approx_quartiles(ranks, ["v"]).collect()
    assert len(rows) == 9
    assert [row.estimate for row in rows] == pytest.approx(
        [r.pct / 100 for r in rows], abs=0.001
    )


def test_approx_distinct_route_counts_are_within_five_percent(
    spark, data_dir, clean_trips
):
    groups = clean_trips.groupby(["time_period", "pickup_month"])
    rows = grid.approx_distinct_routes(spark, data_dir).collect()
    assert {row[:2]: row.trips for row in rows} == groups.size().to_dict()
    for row in rows:
        routes = groups.get_group(row[:2])[
            ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]
        ]
        assert row.routes == pytest.approx(len(routes.drop_duplicates()), rel=0.05)
        assert row.cells == pytest.approx(
            len(routes.iloc[:, :2].drop_duplicates()), rel=0.05
        )


def test_seeded_sample_is_deterministic_and_samples_duplicates_independently(
    spark, town_dir
):
    sample = trips.sample_seeded(spark, town_dir)
    population = trips.read_trips(spark, town_dir)
    assert sample.collect() == trips.sample_seeded(spark, town_dir).collect()
    assert is_drawn_from(sample, population)
    assert is_plausible_count(sample.count(), 0.05 * population.count())
    assert 5 < max(Counter(sample.collect()).values()) < 45


def test_samples_are_independent_of_input_partitioning(spark, tmp_path, configure):
    rows = town.tables()["raw_trips"] * 8
    for subdir in ("here", "moved"):
        for month in range(3):
            file = tmp_path / subdir / "raw_trips.parquet" / f"{month}.parquet"
            town.write_file(file, "raw_trips", rows, row_group_size=500)

    samples, partition_counts = [], set()
    for subdir, max_partition_bytes in (("here", 1 << 30), ("moved", 100_000)):
        configure("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        trips_df = trips.read_trips(spark, str(tmp_path / subdir))
        partition_counts.add(trips_df.rdd.getNumPartitions())
        sample_dfs = seeded_sample(trips_df), capped_sample(
            trips_df, 0.1, 50, per=["time_period"]
        )
        samples.append([Counter(sample.collect()) for sample in sample_dfs])
    assert len(partition_counts) == 2 and samples[0] == samples[1]
    assert Counter(seeded_sample(trips_df, seed=7).collect()) != samples[1][0]


def test_capped_sample_is_uniform_and_limits_only_groups_over_cap(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 600 = 0, 'small', 'hot') AS size"
    )
    sampled_ids = [row.id for row in capped_sample(df, 0.5, 200).collect()]
    assert len(set(sampled_ids)) == len(sampled_ids) == 200
    assert 24_000 < np.mean(sampled_ids) < 36_000

    group_counts = Counter(
        row.size for row in capped_sample(df, 0.5, 200, per=["size"]).collect()
    )
    assert group_counts["hot"] == 200
    assert is_plausible_count(group_counts["small"], 50)


def test_map_samples_are_small_subsets_of_input_pickups(spark, data_dir):
    population = trips.read_trips(spark, data_dir)
    scatter = trips.sample_capped(spark, data_dir)
    assert is_drawn_from(scatter, population)
    assert is_plausible_count(scatter.count(), 0.001 * population.count())

    backdrop = trips.cluster_backdrop(spark, data_dir)
    pickups = backdrop.where("layer = 'pickup' AND cluster_id IS NULL")
    assert is_drawn_from(
        pickups.selectExpr("time_period", "lat pickup_lat"), population
    )
    assert is_plausible_count(pickups.count(), 0.0005 * population.count())
    centers = (
        run_sql(data_dir, build_standalone_sql("trip_layouts"))
        .to_pandas()
        .itertuples(index=False)
    )
    assert sorted(backdrop.where("layer = 'center'").drop("layer").collect()) == sorted(
        centers
    )


def test_map_samples_match_sampling_fraction_on_large_input(spark, town_dir, tmp_path):
    raw_df = spark.read.parquet(f"{town_dir}/raw_trips.parquet")
    replicated_df = raw_df.selectExpr("*", "explode(sequence(1, 400)) AS copy").drop(
        "copy"
    )
    replicated_df.write.parquet(f"{tmp_path}/raw_trips.parquet")
    data_dir = town.write_tables(tmp_path, {})
    trip_count = trips.read_trips(spark, data_dir).count()
    assert not is_plausible_count(0, 0.0005 * trip_count)
    assert is_plausible_count(
        trips.sample_capped(spark, data_dir).count(), 0.001 * trip_count
    )
    assert is_plausible_count(
        trips.cluster_backdrop(spark, data_dir).count(), 0.0005 * trip_count
    )


def test_preview_includes_all_trips_when_under_cap(spark, town_dir):
    preview = trips.preview_trips(spark, town_dir)
    assert preview.count() == trips.read_trips(spark, town_dir).count()
