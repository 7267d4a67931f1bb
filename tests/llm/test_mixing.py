"""Tests for source mixing: word targets, quotas and splitting-tree shard assignment."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan
from zonelab.llm import queries
from zonelab.llm.mixing import mix_report, mixed_documents, plan_mix, repeated_documents
from zonelab.llm.splitting_tree import assign_blocks_to_shards, hypergeometric

DOCS_SCHEMA = "doc_id long, text string, source string"


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes: dict) -> dict:
    """Allocate all words by 5:2:1 weights, cap each source at 3x its size, redistribute excess."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)}, {}
    while weights:
        unit = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if weights[name] * unit > 3 * sizes[name]
        }
        targets |= capped or {name: weight * unit for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_valid_mix(rows, report) -> None:
    assert Counter((r.doc_id, r.size, r.source) for r in report) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in rows
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        group, epochs = by_source[source], target / max(sizes[source], 1)
        assert (
            abs(sum(r.taken for r in group) - target) <= max(r.size for r in group) / 2
        )
        for row in group:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken in (
                math.floor(epochs) * row.size,
                math.ceil(epochs) * row.size,
            )


def test_sample_corpus_meets_targets_without_python_udfs(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    result = queries.source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )
    report = result.collect()
    assert_valid_mix(docs.select("doc_id", "text", "source").collect(), report)
    for source in (
        result.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    ):
        assert source.taken == pytest.approx(source.target, rel=0.01)
    rerun_df = mix_report(
        plan_mix(docs.repartition(7).drop("lang"), queries.SOURCE_WEIGHTS)
    )
    assert sorted(rerun_df.collect()) == sorted(report)


@pytest.mark.usefixtures("either_join")
def test_mix_handles_skewed_source_edge_case_rows_and_upsampling_caps(frame):
    rows = [(n, "w " * (n % 40 + 1), "hot") for n in range(1500)]
    other_sources = ["Z", "a", "", "～", "\U0001f600", None]
    rows += [
        (2000 + n, "w " * (5 + 60 * (n % 2)), other_sources[n % 6]) for n in range(240)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (9, "a twin", "hot")
    ] * 30
    rows += [(5000, None, "silent")]
    docs = frame(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS size", "'x' AS SHARD", "NULL AS row_key"
    )
    plan = plan_mix(docs, (5, 2, 1), block_words=100, shard_blocks=50)
    report = mix_report(plan).collect()
    assert_valid_mix(rows, report)
    assert any(row.target == 3 * row.source_size > 0 for row in report)

    mixed = mixed_documents(docs, plan).collect()
    assert {row[:3] for row in mixed} <= set(rows)
    assert Counter((r.doc_id, count_words(r.text), r.shard) for r in mixed) == Counter(
        (r.doc_id, r.size, shard) for r in report for shard in r.shards
    )


@pytest.mark.parametrize(
    ("hot_id", "note"),
    [("7", "0"), ("NULL", "id")],
    ids=["equal rows", "copies without ids"],
)
def test_skewed_duplicates_are_distributed_across_buckets_and_shards(
    spark, hot_id, note
):
    docs = spark.range(9000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "if(id % 3 = 0, 'all alike', concat('text ', id)) AS text",
        "'only' AS source",
        f"{note} AS note",
    )
    plan = plan_mix(docs, [1], budget_share=2, block_words=20, shard_blocks=300)
    assert plan.groupBy("position.bucket").count().agg(F.max("count")).first()[0] < 400

    mixed = mixed_documents(docs, plan).collect()
    assert Counter(row[:4] for row in mixed) == Counter(
        2 * [*map(tuple, docs.collect())]
    )
    duplicates_per_shard = Counter(
        row.shard for row in mixed if row.text == "all alike"
    )
    assert list(duplicates_per_shard.values()) == pytest.approx([1000] * 6, rel=0.2)


def test_high_cardinality_sources_meet_targets(frame):
    rows = [
        (n, "w " * (1 + n % 7 + 200 * (n % 50 == 0)), f"host{n % 3000}")
        for n in range(6000)
    ]
    report = mix_report(plan_mix(frame(DOCS_SCHEMA, rows), (5, 2, 1))).collect()
    assert_valid_mix(rows, report)


def test_long_text_is_not_truncated_and_tie_breaking_is_deterministic(frame):
    rows = [
        (0, "word " * 1_000_000, "long"),
        *((n, "two words", "tied") for n in range(1, 9)),
    ]
    docs = frame(DOCS_SCHEMA, rows)
    weights = {"long": 2_000_000, "tied": 6}
    plans = [
        plan_mix(df, weights, 2_000_006 / 1_000_016)
        for df in (docs, docs.repartition(3))
    ]
    first, second = (
        Counter(repeated_documents(docs, plan).collect()) for plan in plans
    )
    assert first == second
    assert (first[rows[0]], first.total()) == (2, 5)


def test_named_weights_exclude_unlisted_sources(frame):
    docs = frame(
        DOCS_SCHEMA, [(n, "one two", ["a", None, "c"][n % 3]) for n in range(300)]
    )
    report = mix_report(plan_mix(docs, {"a": 3, None: 1}, budget_share=0.4))
    assert dict(report.groupBy("source").sum("taken").collect()) == {
        "a": 180,
        None: 60,
        "c": 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_mix_handles_empty_input(frame, rows):
    report = mix_report(plan_mix(frame(DOCS_SCHEMA, rows), (5, 2, 1)))
    assert report.collect() == [(1, 0, 0, 0, 0, None, [])] * len(rows)


@pytest.mark.parametrize(
    ("pool", "marked", "drawn"), [(20, 7, 10), (9, 8, 3), (4000, 1500, 2000)]
)
def test_samples_follow_hypergeometric_distribution(spark, pool, marked, drawn):
    params = (F.lit(n).cast("long") for n in (pool, marked, drawn))
    samples = spark.range(5000).select(hypergeometric(*params, F.col("id"))).collect()
    observed_pmf = np.bincount([row[0] for row in samples], minlength=drawn + 1) / 5000
    counts = [
        math.comb(marked, k) * math.comb(pool - marked, drawn - k)
        for k in range(drawn + 1)
    ]
    expected_pmf = [count / math.comb(pool, drawn) for count in counts]
    assert np.abs(np.cumsum(observed_pmf - expected_pmf)).max() < 0.025


@pytest.mark.parametrize("members", [512, 2], ids=["one range", "ranges of ranges"])
def test_splitting_tree_assigns_each_block_once_with_random_mixing(
    frame, monkeypatch, members
):
    monkeypatch.setattr("zonelab.llm.splitting_tree.RANGE_MEMBERS", members)
    quotas = {0: 12_000, 1: 7_999, 2: 1, 3: 0, 4: 37}
    num_shards = 150
    assignments = assign_blocks_to_shards(
        frame("source_rank int, quota long", quotas.items()), num_shards, 1
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (s, b) for s, n in quotas.items() for b in range(n)
    ]
    shard_sizes = np.bincount([row.shard for row in assignments])
    assert (len(shard_sizes), np.ptp(shard_sizes)) == (num_shards, 1)
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_rank == 0]
    )
    assert first_source_counts.var() == pytest.approx(
        shard_sizes.mean() * 0.6 * 0.4, rel=0.35
    )
