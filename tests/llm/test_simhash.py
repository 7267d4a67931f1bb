"""Test SimHash fingerprints, pivot search and connected components against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, get_physical_plan, prose
from zonelab.llm import components, queries
from zonelab.llm.components import EDGE_SCHEMA, connected_components
from zonelab.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    compute_pivot_distances,
    find_candidate_pairs,
)


def fingerprint_of(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def naive_component_roots(
    fingerprints: list[int], ids: list[int], max_distance: int = 3
) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    roots = np.array(ids)
    while (
        new_roots := np.where(adjacency, roots, roots.max()).min(axis=1)
    ).tolist() != roots.tolist():
        roots = new_roots
    return roots.tolist()


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    docs = sorted(queries.read_table(spark, sample_dir, "documents").collect())
    ids = [row.doc_id for row in docs]
    fingerprints = [fingerprint_of(row.text) for row in docs]
    expected = list(
        zip(
            ids,
            (f"{fp:016x}" for fp in fingerprints),
            naive_component_roots(fingerprints, ids),
        )
    )
    assert sorted(queries.simhash_components(spark, sample_dir).collect()) == expected


def test_near_duplicates_with_different_fingerprints_are_grouped(frame):
    texts = [f"{prose(n % 4, 2000)} {prose(n, 12)}" for n in range(60)]
    fingerprints = list(map(fingerprint_of, texts))
    ids = list(range(60))
    rows = sorted(near_duplicate_groups(frame(DOCS_SCHEMA, enumerate(texts))).collect())
    assert [row.component_id for row in rows] == naive_component_roots(
        fingerprints, ids
    )
    assert len(set(fingerprints)) > 3 * len({row.component_id for row in rows})


@pytest.mark.usefixtures("either_join")
def test_edge_case_rows_are_grouped_and_deduplicated(frame):
    texts = [*EDGE_CASE_TEXTS, prose(1, 70_000), "ONE", "a b c d"]
    duplicate_id_rows = [
        (90, "twin"),
        (90, "twin"),
        (None, "twin"),
        (90, "other"),
        (None, "alone"),
    ]
    docs = frame(DOCS_SCHEMA, [*enumerate(texts), *duplicate_id_rows]).selectExpr(
        "*", "map(1, 2) AS fingerprint", "NULL AS row_key", "'x' AS row", "1 AS `a.b`"
    )
    rows = near_duplicate_groups(docs).collect()
    fingerprints = list(map(fingerprint_of, texts))
    ids = list(range(len(texts)))
    expected = list(zip(ids, fingerprints, naive_component_roots(fingerprints, ids)))
    expected += [
        (n, fingerprint_of(text), None if text == "alone" else 90)
        for n, text in duplicate_id_rows
    ]
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    root_docs = [(n, texts[n]) for n, _, root in expected[: len(texts)] if n == root]
    expected_docs = [*root_docs, (90, "twin"), (90, "other"), (None, "alone")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected_docs, key=str
    )


def test_dropping_few_duplicates_does_not_shuffle_text(frame):
    deduped_df = drop_near_duplicates(
        frame(DOCS_SCHEMA, [(n, prose(n % 40, 50)) for n in range(50)])
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(deduped_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(40))


def test_empty_input_produces_no_groups(frame):
    assert near_duplicate_groups(frame(DOCS_SCHEMA, [])).collect() == []


def test_skewed_duplicates_are_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = spark.range(0, 6000, 1, 40).selectExpr(
        "id doc_id", "string(if(id % 3 = 0, 0, id)) text"
    )
    rows = (
        near_duplicate_groups(docs)
        .selectExpr("component_id", "spark_partition_id()")
        .collect()
    )
    partition_counts = Counter(
        partition for component_id, partition in rows if component_id == 0
    )
    assert partition_counts.total() == 2000
    assert max(partition_counts.values()) < 700


def test_splitting_oversized_cells_preserves_components(frame, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(3)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        fingerprints.add(
            rng.choice([0, 2**64 - 1, rng.choice(sorted(fingerprints))]) ^ flip_mask
        )
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()

    edges = link_fingerprints(frame("fingerprint long", zip(signed)), 3, cell_rows=25)
    roots = dict(connected_components(edges).collect())
    assert [roots.get(fp, fp) for fp in signed] == naive_component_roots(signed, signed)


def test_pivot_filter_prunes_distant_pairs_without_false_negatives():
    random_fingerprints = np.random.default_rng(7).integers(
        2**64, size=1000, dtype=np.uint64
    )
    fingerprints = np.append(
        random_fingerprints, random_fingerprints[:100] ^ np.uint64(0b10101)
    )
    batches = find_candidate_pairs(
        compute_pivot_distances(fingerprints), np.zeros(len(fingerprints), int), 3
    )
    candidates = {
        frozenset(pair) for left, right in batches for pair in zip(left, right)
    }
    assert candidates >= {frozenset((n, 1000 + n)) for n in range(100)}
    assert len(candidates) < 110


def test_chain_and_star_graphs_converge_despite_lost_shuffle_output(
    spark, frame, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark_env = spark.sparkContext._jsc.env()
    materialize = components.materialize
    checkpoints = []

    def materialize_and_drop_shuffle_output(edges):
        checkpoints.append(materialize(edges))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpoints[-1]

    monkeypatch.setattr(components, "materialize", materialize_and_drop_shuffle_output)
    edges = [(n + 1, n) for n in range(499)] + [(999, n) for n in range(500, 999)]
    roots = dict(connected_components(frame(EDGE_SCHEMA, edges)).collect())
    assert roots == {n: 0 if n < 500 else 500 for n in range(1000)}
    assert len(checkpoints) <= 11
