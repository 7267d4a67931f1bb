"""Score document quality line by line with a conditional random field (CRF).

The CRF labels each line good or bad from its own features and those of its neighbours. The
length-weighted mean of the forward-backward marginals is the document's ``good_share``, and the
quality score increases monotonically with it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import (
    TextBatch,
    bounds_from_lengths,
    segment_ids,
    batched_text_udf,
)
from zonelab.llm.chain_crf import ChainBatch
from zonelab.llm.columns import sanitize_text, with_struct_fields
from zonelab.llm.line_features import NUM_FEATURES, extract_line_features
from zonelab.llm.training import fit_logistic, labelled_texts

REGULARIZATION = 1.0

# Lower bound on the standard deviation, so scaling does not amplify near-constant features.
MIN_FEATURE_SCALE = 0.05

QUALITY_SCORE_TYPE = (
    "struct<quality: double, good_share: double, line_quality: array<float>>"
)


class QualityModel(NamedTuple):
    """Feature scaling statistics, CRF parameters, and the ``good_share`` that scores 0.5."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    coupling: float
    passing_share: float = 0.5

    def line_marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability that each line is good, given all lines of its document."""
        chains = ChainBatch(bounds)
        unary_scores = chains.fields(
            (features - self.means) / self.spreads, self.weights
        )
        return chains.infer(unary_scores, self.coupling).marginals

    def rate(self, texts: TextBatch) -> pa.Array:
        """Compute the quality scores for a batch of texts."""
        features, lengths, bounds = extract_line_features(texts)
        marginals = self.line_marginals(features, bounds)
        good_fractions = _good_byte_fractions(marginals, lengths, bounds)
        scores = {
            "quality": np.interp(
                good_fractions, (0, self.passing_share, 1), (0, 0.5, 1)
            ),
            "good_share": good_fractions,
            "line_quality": pa.ListArray.from_arrays(
                bounds, marginals.astype(np.float32)
            ),
        }
        return pa.record_batch(scores).to_struct_array()


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = 5_000,
    max_lines: int = 150_000,
) -> QualityModel:
    """Train on up to ``max_documents`` whole documents with at most ``max_lines`` lines in total.

    Label 1 means good. Labels are per document: each line inherits its document's label, except
    that a per-line logistic regression first identifies the good lines of bad documents.
    Null and conflicting labels are ignored. With a single class, all scores are biased towards it;
    with no labels, every text with at least one line scores 0.5.
    """
    sample_df = labelled_texts(
        docs, labels, label_column, max_documents, id_column, text_column
    )
    features, lengths, bounds, is_good = _training_lines(sample_df, max_lines)
    if not len(is_good):
        return QualityModel(
            np.zeros(NUM_FEATURES),
            np.ones(NUM_FEATURES),
            np.zeros(3 * NUM_FEATURES + 1),
            0.0,
        )

    means = features.mean(axis=0)
    stds = np.maximum(features.std(axis=0), MIN_FEATURE_SCALE)
    scaled_features = (features - means) / stds
    chains = ChainBatch(bounds)
    line_labels = _infer_line_labels(scaled_features, lengths, bounds, is_good)
    model = QualityModel(
        means,
        stds,
        *chains.fit(
            chains.with_neighbours(scaled_features), line_labels, REGULARIZATION
        ),
    )
    good_fractions = _good_byte_fractions(
        model.line_marginals(features, bounds), lengths, bounds
    )
    return model._replace(passing_share=_select_threshold(good_fractions, is_good))


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``quality``, ``good_share`` and ``line_quality`` columns without a shuffle.

    ``line_quality`` holds the probability that each non-blank line is good, and ``good_share`` is
    their byte-weighted mean. ``quality`` rescales ``good_share`` so that the pass threshold is 0.5.
    All values are between 0 and 1 and depend only on the document's full text.

    Null, empty or blank text has no lines and scores 0. Identical texts get identical results
    regardless of other columns, and empty input produces empty output. Existing columns with the
    same names are overwritten.
    """
    score_udf = batched_text_udf(lambda: model.rate, QUALITY_SCORE_TYPE)
    return with_struct_fields(docs, score_udf(sanitize_text(text_column)))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Filter to rows that ``score_quality`` scores at least 0.5, leaving columns unchanged."""
    score_udf = batched_text_udf(lambda: model.rate, QUALITY_SCORE_TYPE)
    return docs.where(score_udf(sanitize_text(text_column))["quality"] >= 0.5)


def _training_lines(sample_df: DataFrame, max_lines: int) -> tuple[np.ndarray, ...]:
    """Collect line features, lengths, bounds and labels of documents that fit in ``max_lines``."""

    def featurize(texts: TextBatch) -> pa.Array:
        features, lengths, bounds = extract_line_features(texts)
        rows = np.column_stack((lengths, features))
        return pa.ListArray.from_arrays(bounds * (NUM_FEATURES + 1), rows.ravel())

    features_col = batched_text_udf(lambda: featurize, "array<double>")(F.col("text"))
    table = (
        sample_df.selectExpr(
            "*", r"regexp_count(text, r'\S[^\n]*') AS n", "xxhash64(text) AS chance"
        )
        .where(F.col("n").between(1, max_lines))
        .select("label", "n", "chance", features_col.alias("lines"))
        .selectExpr(
            "*",
            "sum(n) OVER (ORDER BY chance, label ROWS UNBOUNDED PRECEDING) AS so_far",
        )
        .where(F.col("so_far") <= max_lines)
        .toArrow()
        .sort_by("so_far")
    )
    feature_lists = table["lines"].combine_chunks()
    rows = feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES + 1)
    bounds = bounds_from_lengths(
        feature_lists.value_lengths().to_numpy() // (NUM_FEATURES + 1)
    )
    return rows[:, 1:], rows[:, 0], bounds, table["label"].to_numpy() == 1


def _infer_line_labels(
    scaled_features: np.ndarray,
    lengths: np.ndarray,
    bounds: np.ndarray,
    is_good: np.ndarray,
) -> np.ndarray:
    """Derive line labels from document labels.

    A line in a bad document is relabelled good if it is predicted good and another line in the same
    document is predicted bad.
    """
    doc_index = segment_ids(bounds)
    inputs = np.column_stack((scaled_features, np.ones(len(scaled_features))))
    weights = fit_logistic(
        inputs, is_good[doc_index], REGULARIZATION, lengths / lengths.mean()
    )
    predicted_good = inputs @ weights > 0
    has_bad_line = np.bincount(doc_index, ~predicted_good) > 0
    return (is_good[doc_index] | has_bad_line[doc_index] & predicted_good).astype(float)


def _good_byte_fractions(
    marginals: np.ndarray, lengths: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    doc_index = segment_ids(bounds)
    num_docs = len(bounds) - 1
    good_bytes = np.bincount(doc_index, marginals * lengths, num_docs)
    return good_bytes / np.maximum(np.bincount(doc_index, lengths, num_docs), 1)


def _select_threshold(good_fractions: np.ndarray, is_good: np.ndarray) -> float:
    """Return the threshold with the best training accuracy, breaking ties by closeness to 0.5."""
    thresholds = sorted(np.arange(1, 100) / 100, key=lambda t: abs(t - 0.5))
    return float(
        max(
            thresholds, key=lambda t: np.count_nonzero((good_fractions >= t) == is_good)
        )
    )
