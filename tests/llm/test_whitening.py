"""Test Lanczos bidiagonalisation and whitening against the covariance eigendecomposition."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonelab.llm import queries
from zonelab.llm.lanczos import Bidiagonalisation, top_singular_vectors
from zonelab.llm.passes import MultiPassTable, small_batches
from zonelab.llm.vector_grid import exact_sums, quantize_vector, scaled_deviation
from zonelab.llm.whitening import fit_whitening, whiten

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [], [None, 1, 1], [math.nan, 1, 1], [1, -math.inf, 1], [1, 2]]

SPECTRA = {
    "flat": np.linspace(1.1, 1, 64),
    "steep": 0.1 ** np.arange(12),
    "repeated": np.array([5, 5, 5, 4, 3, 2, 1, *[0] * 57]),
    "twins among many": np.array([9, 9, 7, 7, 5, 4, *np.linspace(1, 0.5, 294)]),
    "one empty direction": np.append(np.linspace(1.1, 1, 63), 0),
    "rank two": np.array([3, 1, *[0] * 30]),
    "all equal": np.ones(10),
}


def matrix_with_singular_values(values: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(len(values))
    left, right = (
        np.linalg.qr(rng.normal(size=(n, len(values)))).Q for n in (400, len(values))
    )
    return left * values @ right


def make_matvec(matrix: np.ndarray, calls: list):
    def matvec(weights: np.ndarray) -> tuple[np.ndarray, float]:
        calls.append(left := matrix @ weights)
        return matrix.T @ left, left @ left

    return matvec


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_top_singular_vectors_are_gram_eigenvectors_to_double_precision(spectrum):
    values = SPECTRA[spectrum]
    matrix = matrix_with_singular_values(values)
    eigvals, eigvecs = top_singular_vectors(
        make_matvec(matrix, []), len(values), values @ values, 4, 1
    )
    tolerance = 1e-13 * values[0] ** 2
    assert eigvals == pytest.approx(values[:4] ** 2, rel=0, abs=tolerance)
    assert (
        np.abs(eigvecs @ matrix.T @ matrix - eigvals[:, None] * eigvecs).max()
        < tolerance
    )
    assert np.abs(eigvecs @ eigvecs.T - np.eye(4)).max() < 1e-13


def test_bases_are_orthonormal_and_bidiagonalise_matrix():
    matrix = matrix_with_singular_values(0.8 ** np.arange(40))
    lanczos = Bidiagonalisation(make_matvec(matrix, []), 40, shift=1e-4, seed=1)
    for _ in range(40):
        lanczos.step()
    damped = np.vstack((matrix, 0.01 * np.eye(40)))
    left = damped @ lanczos.weights.T
    right = lanczos.right.T
    assert (
        max(np.abs(basis.T @ basis - np.eye(40)).max() for basis in (left, right))
        < 1e-12
    )
    bidiagonal = np.diag(lanczos.alphas) + np.diag(lanczos.betas[:-1], 1)
    assert np.abs(left.T @ damped @ right - bidiagonal).max() < 1e-12


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions():
    values, calls = 1 / np.arange(1, 385), []
    matvec = make_matvec(matrix_with_singular_values(values), calls)
    top_singular_vectors(matvec, len(values), values @ values, 4, 1)
    assert len(calls) < 40


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr("zonelab.llm.passes.FAN_IN", 2)
    table = MultiPassTable(spark.range(0, 1000, 1, 9))
    sums = table.total(
        lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]), 2
    )
    assert list(sums) == [1000, 499_500]


def test_small_batches_limits_batch_size_only_within_context(spark):
    table = MultiPassTable(
        spark.range(0, 64, 1, 1).selectExpr("repeat('x', 65536) || id")
    )
    with small_batches(spark):
        assert table.total(lambda _: np.ones(1), 1) >= 8
    assert table.total(lambda _: np.ones(1), 1) == 1


def test_whitening_skips_invalid_vectors_and_handles_column_name_collisions(
    frame, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    valid = np.random.default_rng(1).normal(size=(100, 3)) * [3, 1, 0] + [1e6, 0, 0.1]
    valid = np.vstack((valid, valid[:30]))
    vectors = frame(
        VECTORS_SCHEMA,
        [(None, vector) for vector in (*valid.tolist(), *INVALID_VECTORS)],
    )
    vectors = vectors.selectExpr("*", "'x' AS Whitened", "1 AS length", "2 AS rows")
    model = fit_whitening(vectors, components=5)
    variances = np.linalg.eigvalsh(np.cov(valid.T, bias=True))[:0:-1]
    assert (model.rows, *model.deviations**2) == pytest.approx(
        (130, *variances), rel=1e-12
    )
    assert model.identity_error < 1e-12

    actual = [row.whitened for row in whiten(vectors, model).collect()]
    assert actual[130:] == [None] * len(INVALID_VECTORS)
    assert np.cov(np.transpose(actual[:130]), bias=True) == pytest.approx(
        np.eye(2), abs=1e-9
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.1, 0.7])] * 7], ids=len)
def test_fewer_than_two_distinct_vectors_yield_no_components(
    spark, frame, tmp_path, rows
):
    vectors = frame(VECTORS_SCHEMA, rows)
    actual = whiten(vectors, fit_whitening(vectors, 4)).collect()
    assert [row.whitened for row in actual] == [vector and [] for _, vector in rows]
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_fit_deduplicates_vectors_and_deviation_is_null_on_int64_overflow(
    spark, frame, tmp_path
):
    rows = [
        (1, [-1e9, 0]),
        (2, [0, 0]),
        (3, [1e9, 0]),
        (3, [1e9, 0.001]),
        (4, [math.nan, 0]),
    ]
    frame(VECTORS_SCHEMA, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())
    assert [row[:4] for row in actual] == [
        (1, 1, 3, None),
        (2, 1, 3, 0),
        *[(3, 1, 3, None)] * 2,
    ]
    assert [row.whitened for row in actual] == pytest.approx(
        1.5**0.5 * np.array([-1, 0, 1, 1])
    )


def test_blocks_preserve_values_for_any_dtype(frame, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [
        [-128, 127],
        [127, 127],
        [128, 0],
        [-32768, 5],
        [32768, 1],
        [0.5, 9],
        [0.1, 3e4],
    ]
    model = fit_whitening(frame(VECTORS_SCHEMA, enumerate(rows)).coalesce(1), 2)
    variances = np.linalg.eigvalsh(np.cov(np.transpose(rows), bias=True))[::-1]
    assert model.mean == pytest.approx(np.mean(rows, axis=0), rel=1e-12)
    assert model.deviations**2 == pytest.approx(variances, rel=1e-12)


def test_quantization_rounds_down_and_raises_on_int64_overflow(frame):
    quantized = quantize_vector(F.col("embedding"), 256)
    actual = (
        frame(VECTORS_SCHEMA, enumerate([[-0.0, -1e-9, 0.999], *INVALID_VECTORS]))
        .select(quantized)
        .collect()
    )
    assert [row[0] for row in actual] == [[0, -1, 255], *[[]] * 5, [256, 512]]
    with pytest.raises(Exception, match="beyond 64 bits"):
        frame(VECTORS_SCHEMA, [(1, [2.0**55])]).select(quantized).collect()


@pytest.mark.parametrize(
    "entries",
    [
        [0, math.isqrt(2**63)],
        [0, math.isqrt(2**63) + 1],
        [0, 2**32],
        [2**63 - 1, 2**63 - 2, 2**63 - 7],
        [*[2**63 - 1] * 3, 1 - 2**63],
    ],
)
def test_sums_and_deviations_are_exact_up_to_int64_limit(frame, entries):
    quantized = frame(
        "x array<long>", [*(([x],) for x in entries), ([],), (None,), ([1, 2],)]
    )
    n = len(entries)
    sums = exact_sums(quantized, "x", 1)
    assert sums == [sum(entries)]
    expected = [(n * x - sums[0]) ** 2 for x in entries]
    actual = [
        row[0]
        for row in quantized.select(scaled_deviation(F.col("x"), n, sums)).collect()
    ]
    assert (
        actual == [value if value < 2**63 else None for value in expected] + [None] * 3
    )


def test_variance_overflow_raises(frame):
    with pytest.raises(ValueError, match="beyond double precision"):
        fit_whitening(frame(VECTORS_SCHEMA, [(1, [1e200]), (2, [0])]), 1)


def test_whitened_sample_embeddings_match_covariance_eigendecomposition(
    spark, sample_dir
):
    rows = sorted(queries.read_table(spark, sample_dir, "embeddings").collect())
    quantized = np.floor(256 * np.array([row.embedding for row in rows])).astype(
        np.int64
    )
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, eigvecs = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (quantized - sums / n) @ eigvecs[:, :-5:-1] / np.sqrt(variances[:-5:-1])

    result = queries.whitened_embeddings(spark, sample_dir)
    assert [t for _, t in result.dtypes] == "bigint int bigint bigint".split() + [
        "double"
    ] * 3
    actual = result.toPandas().pivot(index="vec_id", columns="component")
    signs = np.sign(expected[0] * actual.whitened.iloc[0].to_numpy())
    assert np.abs(signs * actual.whitened.to_numpy() - expected).max() < 1e-10
    assert (actual.deviation.T == np.square(n * quantized - sums).sum(axis=1)).all(
        axis=None
    )
    assert np.allclose(
        actual.explained, variances[:-5:-1] / variances.sum(), rtol=1e-12, atol=0
    )
    assert (actual.n == n).all(axis=None) and (actual.identity_error < 1e-12).all(
        axis=None
    )
