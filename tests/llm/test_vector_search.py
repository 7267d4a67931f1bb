"""Test exact and approximate vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import get_physical_plan
from zonelab.llm import queries, vector_tiles
from zonelab.llm.approximate_search import (
    MAX_QUERIES_PER_REQUEST,
    ShardScanner,
    nearest_by_cosine,
)
from zonelab.llm.exact_search import top_inner_products
from zonelab.llm.one_bit_codes import CodePack, encode_vectors, random_rotation
from zonelab.llm.vector_tiles import Tiling

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (90, None),
    (91, [None, 1]),
    (92, [math.nan, 1]),
    (93, [-math.inf, 1]),
    (None, [1, 1]),
]


def naive_top_k(scores: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id, row in zip(query_ids, scores):
        ranked_ids = [
            n
            for n in np.argsort(-row, kind="stable")[: k + 1].tolist()
            if n != query_id
        ]
        rows += [
            (query_id, rank, n, row[n].item())
            for rank, n in enumerate(ranked_ids[:k], start=1)
        ]
    return rows


def make_unit_vectors(count: int, dim: int, offset: float = 0) -> np.ndarray:
    vectors = np.random.default_rng(count).standard_normal((count, dim)) + offset
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_exact_search_matches_sql_on_sample_embeddings(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = conn.sql(queries.HIGHEST_INNER_PRODUCTS_SQL).to_arrow_table()
    result = queries.highest_inner_products(spark, sample_dir)
    assert "Broadcast" not in get_physical_plan(result)
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "tiling", [Tiling(min_shards=1), Tiling(side_bytes=12_000, fan_in=3)]
)
def test_ties_break_by_lowest_id_for_any_tiling(frame, tiling):
    vectors = np.random.default_rng(1).uniform(-1, 1, (4500, 3))
    corpus = frame(VECTORS_SCHEMA, enumerate(vectors))
    quantized = np.floor(2 * vectors).astype(int)
    actual = top_inner_products(
        corpus.where("vec_id % 15 = 0"), corpus, 7, 2, tiling=tiling
    )
    assert sorted(actual.collect()) == naive_top_k(
        quantized[::15] @ quantized.T, range(0, 4500, 15), 7
    )


def test_inner_products_are_exact_beyond_double_precision(frame):
    large = 2**30 + 1
    corpus = frame(
        VECTORS_SCHEMA, [(0, [large, 1]), (1, [large, 2]), (2, [0, -(2**40)])]
    )
    actual = sorted(
        top_inner_products(corpus.where("vec_id != 1"), corpus, 1).collect()
    )
    assert actual == [(0, 1, 1, large**2 + 2), (2, 1, 0, -(2**40))]


@pytest.mark.parametrize("component", [2.0**33, -1e300, 1e308])
def test_int64_score_overflow_raises(frame, component):
    corpus = frame(VECTORS_SCHEMA, [(0, [2**28, 1]), (1, [component, 0])])
    with pytest.raises(Exception, match="beyond 64 bits"):
        top_inner_products(corpus.where("vec_id = 0"), corpus, 5, scale=2).collect()


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (top_inner_products, [(1, 2), (2, 2), (3, 0), (4, -1)]),
        (nearest_by_cosine, [(1, 1), (2, 1), (4, -1)]),
    ],
)
def test_search_skips_invalid_rows_and_deduplicates(frame, search, expected):
    rows = [
        (0, [1, 0]),
        (2, [2, 0]),
        (1, [2, 0]),
        (3, [0, 0]),
        (4, [-1, 0]),
        (4, [5, 5]),
    ] * 2
    corpus = frame(VECTORS_SCHEMA, [*rows, (5, [1, 0, 0]), (6, []), *INVALID_VECTORS])
    corpus = corpus.selectExpr("*", "1 AS id", "2 AS vector", "NULL AS score")
    query_df = corpus.where("vec_id IS NULL OR vec_id = 0 OR vec_id >= 5")
    ranked = [(0, rank, *entry) for rank, entry in enumerate(expected, start=1)]
    assert sorted(search(query_df, corpus, 10).collect()) == ranked
    assert search(query_df, frame(VECTORS_SCHEMA, []), 10).collect() == []
    assert search(frame(VECTORS_SCHEMA, []), corpus, 10).collect() == []


@pytest.mark.parametrize(("length", "offset"), [(64, 0), (300, 2), (2, 0)])
def test_approximate_search_has_high_recall_and_exact_scores(frame, length, offset):
    vectors = make_unit_vectors(5000, length, offset)
    norms = 10.0 ** np.random.default_rng(2).integers(-200, 200, (5000, 1))
    corpus = frame(VECTORS_SCHEMA, enumerate(vectors * norms))
    cosines = vectors[::25] @ vectors.T
    query_df = corpus.where("vec_id % 25 = 0")
    actual = nearest_by_cosine(
        query_df, corpus, 5, tiling=Tiling(min_shards=2)
    ).collect()
    expected = {(row[0], row[2]) for row in naive_top_k(cosines, range(0, 5000, 25), 5)}
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.98 * len(
        expected
    )
    for row in actual:
        assert row.score == pytest.approx(
            cosines[row.query_id // 25, row.vec_id], abs=1e-13
        )


def test_approximate_search_has_high_recall_on_sample_embeddings(
    spark, sample_dir, either_join
):
    rows = sorted(queries.read_table(spark, sample_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (r[0], r[2])
        for r in naive_top_k(vectors[::50] @ vectors.T, range(0, len(rows), 50), 5)
    }
    actual = {
        (r[0], r[2]) for r in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)


def test_estimates_are_unbiased_with_calibrated_standard_errors():
    vectors = make_unit_vectors(2000, 64, 0.5)
    rotation = random_rotation(64, 256, 1)
    pack = CodePack.encode(np.arange(1900), vectors[100:], rotation)
    estimates, std_errors = pack.estimate(vectors[:100], rotation)
    z_scores = (estimates - vectors[:100] @ vectors[100:].T) / std_errors
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.1)


def test_error_bounds_prune_most_candidates_before_reranking(frame):
    query_vectors = make_unit_vectors(50, 64)
    vectors = make_unit_vectors(2000, 64)
    codes = encode_vectors(
        frame("id long, vector array<double>", enumerate(vectors)), 256, 1
    )
    thresholds = np.sort(query_vectors @ vectors.T)[:, -5]
    block = pa.table(
        {
            "id": range(50),
            "block": [0] * 50,
            "vector": list(query_vectors),
            "bar": thresholds,
        }
    )
    requests = ShardScanner(256, 1, 20, confidence=2.5).within_bounds(
        block, codes.toArrow()
    )
    assert 5 * 50 <= sum(map(len, requests["askers"])) < 0.06 * 50 * 2000


@pytest.fixture
def shuffled_to_tiles(monkeypatch) -> list[pa.Table]:
    """Capture the exact corpus-side shuffle input for each set of tiles."""
    original_copied = vector_tiles._copied
    shuffle_inputs = []

    def capture_shuffle_input(df, part, parts):
        df = original_copied(df, part, parts)
        if part == "block":
            shuffle_inputs.append(df.toArrow())
        return df

    monkeypatch.setattr(vector_tiles, "_copied", capture_shuffle_input)
    return shuffle_inputs


def test_only_codes_are_replicated_to_every_block(frame, shuffled_to_tiles):
    vectors = make_unit_vectors(10_000, 64)
    corpus = frame(VECTORS_SCHEMA, enumerate(vectors))
    tiling = Tiling(side_bytes=5500, fan_in=200)
    actual = nearest_by_cosine(
        corpus.where("vec_id % 100 = 0"), corpus, 5, tiling=tiling
    ).collect()
    expected = {
        (r[0], r[2])
        for r in naive_top_k(vectors[::100] @ vectors.T, range(0, 10_000, 100), 5)
    }
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.98 * len(
        expected
    )

    codes, shortlisted, second_pass_codes, reranked = shuffled_to_tiles
    num_blocks = len(codes["block"].unique())
    assert num_blocks >= 8 and "vector" not in codes.column_names
    assert sum(len(ids.as_py()) for ids in codes["ids"].unique()) == 8 * len(vectors)
    assert set(codes["bits"].to_pylist()) == set(second_pass_codes["bits"].to_pylist())
    assert len(shortlisted) + len(reranked) < 0.25 * num_blocks * len(vectors)
    assert (
        sum(table.nbytes for table in shuffled_to_tiles)
        < 0.45 * num_blocks * vectors.nbytes
    )


def test_heavily_duplicated_vectors_are_not_shuffled_as_pairs(frame, shuffled_to_tiles):
    vectors = make_unit_vectors(6000, 16)
    vectors[::3] = vectors[0]
    corpus = frame(VECTORS_SCHEMA, enumerate(vectors))
    actual = nearest_by_cosine(corpus.where("vec_id % 15 = 0"), corpus, 2).collect()
    neighbor_overrides = {0: (3, 6)}
    assert sorted(row[:3] for row in actual) == [
        (query_id, rank, neighbor_id)
        for query_id in range(0, 6000, 15)
        for rank, neighbor_id in enumerate(
            neighbor_overrides.get(query_id, (0, 3)), start=1
        )
    ]
    query_lists = shuffled_to_tiles[-1]["askers"]
    assert query_lists.null_count >= 2000
    assert all(
        len(query_list) <= MAX_QUERIES_PER_REQUEST
        for query_list in query_lists.drop_null()
    )
