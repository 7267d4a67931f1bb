"""Shared training utilities for the small models: bounded sampling and an optimizer."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.llm.columns import sanitize_text


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of up to ``max_rows`` distinct rows.

    A hash threshold filters the input to a small multiple of ``max_rows`` before the shuffle.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53
    return (
        df.where(uniform_hash < fraction)
        .distinct()
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_documents: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return deduplicated ``text`` and ``label`` rows for up to ``max_documents`` documents.

    Labels other than 0 and 1, conflicting labels and labels with no matching document are ignored.
    For rows that share an id, the lexicographically greatest text is used. Sampling is done on ids
    alone, so only the sampled texts are shuffled.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    valid_labels = (
        labels.select(id_column, F.col(label_column).cast("double"))
        .toDF("id", "mark")
        .where("mark IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("mark").alias("mark"))
        .where("mark IN (0, 1)")
        .join(texts.select("id").distinct(), "id", "left_semi")
        .selectExpr("id", "int(mark) AS label")
    )
    sampled_texts = texts.join(
        F.broadcast(bounded_sample(valid_labels, max_documents)), "id"
    )
    deduplicated = sampled_texts.groupBy("id", "label").agg(F.max("text").alias("text"))
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return deduplicated.select("text", "label").distinct().coalesce(num_partitions)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its coefficients."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        loss = np.sum(sample_weights * (np.logaddexp(0, log_odds) - targets * log_odds))
        return loss, features.T @ (sample_weights * (sigmoid(log_odds) - targets))

    return minimize(objective, features.shape[1], l2_penalty)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    l2_penalty: float,
    max_steps: int = 500,
) -> np.ndarray:
    """Find the minimizer of an L2-regularized convex function using BFGS with backtracking.

    ``objective`` returns the loss and gradient for a parameter vector.
    """

    def regularized_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(params)
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    params = np.zeros(num_params)
    loss, gradient = regularized_objective(params)
    inverse_hessian = np.eye(num_params)
    step_size = 1 / (1 + np.linalg.norm(gradient))
    for _ in range(max_steps):
        direction = -inverse_hessian @ gradient
        expected_decrease = -gradient @ direction
        if expected_decrease <= 1e-8 * (1 + abs(loss)):
            break
        while (trial := regularized_objective(params + step_size * direction))[
            0
        ] > loss - step_size * expected_decrease / 1e4:
            step_size /= 4
        step = step_size * direction
        gradient_delta = trial[1] - gradient
        params, (loss, gradient), step_size = (
            params + step,
            trial,
            min(4 * step_size, 1),
        )
        if (curvature := step @ gradient_delta) <= 0:
            break
        update_matrix = np.eye(num_params) - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            update_matrix @ inverse_hessian @ update_matrix.T
            + np.outer(step, step) / curvature
        )
    return params
