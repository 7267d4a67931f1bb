"""Train lexicons of toxic tokens, scored by log-odds with Dirichlet priors.

All counting and significance testing runs in Spark. Only the tokens that pass the tests, which make
up the model, are collected to the driver, and there is no cap on their number.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.llm.lexicon import Lexicon, distinct_tokens
from zonelab.llm.passes import MultiPassTable
from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup
from zonelab.runtime import cached, materialize, materialize_with_metrics

# Per-token prior, as a document pseudo-count split between classes by their overall token shares.
PRIOR_DOCUMENTS = 1.0

# Tokens that share a stem (a fixed-length prefix) form a family, with one vote per token. If the
# votes meet the thresholds below, each member that itself skews toxic gets an extra pseudo-count of
# FAMILY_DOCUMENTS, split in proportion to the votes. This boosts rare inflections of an insult. A
# single insult has only one vote, so it does not affect harmless words with the same prefix.
STEM_LENGTHS, FAMILY_DOCUMENTS = (4, 6), 6.0

# A token is a candidate if its log-odds and support (log-likelihood ratio against chance) meet
# these thresholds. It is selected if its noisy-OR activation probability is at least MIN_BLAME after
# BLAME_STEPS EM iterations. All other tokens are pooled and share one slightly negative score.
MIN_LOG_ODDS, MIN_SUPPORT = 2.5, 5.0
MIN_BLAME, BLAME_STEPS = 0.1, 20

# The noisy-OR fit treats each token as if it also occurred in this fraction of additional clean
# documents, so no number of duplicates can push its probability to 1.
BACKGROUND_PROBABILITY = 0.1

# SQL over the ``clean`` and ``toxic`` counts, where ``share`` is the toxic fraction of all counts.
_LOG_ODDS = f"ln(toxic / share + {PRIOR_DOCUMENTS}D) - ln(clean / (1 - share) + {PRIOR_DOCUMENTS}D)"
_SUPPORT = """if(toxic > 0, toxic * ln(toxic / (clean + toxic) / share), 0)
    + if(clean > 0, clean * ln(clean / (clean + toxic) / (1 - share)), 0)"""
_IS_CANDIDATE = (
    f"toxic > 0 AND {_LOG_ODDS} >= {MIN_LOG_ODDS}D AND {_SUPPORT} >= {MIN_SUPPORT}D"
)

_LABELS = ("clean", "toxic")


class _Totals(NamedTuple):
    """Per-class counts summed over all tokens."""

    clean: float
    toxic: float

    @property
    def share(self) -> float:
        return self.toxic / (self.clean + self.toxic)


def learn_lexicons(sample: DataFrame, num_folds: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one trained on all documents.

    The sample must have ``text``, ``label`` (0 or 1) and ``fold`` columns and no duplicate rows.
    Tokens are counted once per document. All lexicons are trained together, keyed by the held-out
    fold in the ``without`` column.
    """
    occurrences = sample.withColumn(
        "tokens", distinct_tokens(F.col("text"))
    ).selectExpr(
        "fold", "label", "xxhash64(text) AS document", "explode_outer(tokens) AS token"
    )
    count_exprs = {
        f"{name}_{held_out}": f"count(if(label = {label} AND fold != {held_out}, token, NULL))"
        for held_out in range(num_folds + 1)
        for label, name in enumerate(_LABELS)
    }
    counts, sums = materialize_with_metrics(
        occurrences.groupBy("token").agg(
            *(F.expr(f"{sql} AS {n}") for n, sql in count_exprs.items())
        ),
        **{name: f"nvl(sum({name}), 0)" for name in count_exprs},
    )
    totals = {
        n: _Totals(sums[f"clean_{n}"], sums[f"toxic_{n}"]) for n in range(num_folds + 1)
    }
    totals = {held_out: total for held_out, total in totals.items() if all(total)}
    lexicons = [Lexicon([], np.zeros(0), 0.0)] * (num_folds + 1)
    if totals:
        selected = _filter_by_noisy_or(
            _find_candidates(counts, totals), occurrences.where("label = 1")
        )
        for held_out, total in totals.items():
            fold_tokens = selected.filter(selected["without"].to_numpy() == held_out)
            lexicons[held_out] = _build_lexicon(fold_tokens.sort_by("token"), total)
    return lexicons


def _find_candidates(counts: DataFrame, totals: dict[int, _Totals]) -> DataFrame:
    """Return each lexicon's candidates with ``log_odds`` and ``cause`` (a stem or token hash)."""

    def unpivot_folds(wide_df: DataFrame, key: str) -> DataFrame:
        rows = ", ".join(
            f"{n}, clean_{n}, toxic_{n}, {t.share}D" for n, t in totals.items()
        )
        return wide_df.selectExpr(
            key, f"stack({len(totals)}, {rows}) (without, clean, toxic, share)"
        )

    prefixes = ", ".join(
        f"'{length}:' || left(token, {length})" for length in STEM_LENGTHS
    )
    stem_expr = f"explode(array({prefixes})) AS stem"
    # Sum votes as integer millionths so the result does not depend on summation order.
    vote_exprs = (
        f"sum({name}_{n} * 1000000 div greatest(clean_{n} + toxic_{n}, 1)) / 1e6D AS {name}_{n}"
        for n in totals
        for name in _LABELS
    )
    stem_votes = (
        counts.selectExpr("*", stem_expr).groupBy("stem").agg(*map(F.expr, vote_exprs))
    )
    prior_exprs = (
        f"{FAMILY_DOCUMENTS}D * {name} / (clean + toxic) AS more_{name}"
        for name in _LABELS
    )
    priors = (
        unpivot_folds(stem_votes, "stem")
        .where(_IS_CANDIDATE)
        .selectExpr("without", "stem", *prior_exprs)
    )

    tokens = unpivot_folds(counts, "token").where("toxic > share * (clean + toxic)")
    tokens = tokens.selectExpr("*", "clean AS own_clean", "toxic AS own_toxic")
    with_priors = tokens.selectExpr("*", stem_expr).join(priors, ["without", "stem"])
    smoothed = with_priors.withColumns(
        {name: F.col(name) + F.col(f"more_{name}") for name in _LABELS}
    )
    score_expr = (
        f"struct({_LOG_ODDS} AS log_odds, xxhash64(without, nvl(stem, token)) AS cause)"
    )
    return (
        tokens.unionByName(smoothed, allowMissingColumns=True)
        .where(_IS_CANDIDATE)
        .groupBy("without", "token", "own_clean", "own_toxic")
        .agg(F.expr(f"max({score_expr}) AS best"))
        .selectExpr("* EXCEPT (best)", "best.*")
    )


def _filter_by_noisy_or(
    candidates: DataFrame, toxic_occurrences: DataFrame
) -> pa.Table:
    """Keep candidates whose cause is likely enough to make a document toxic on its own.

    Fits a noisy-OR model by expectation-maximization, with one pass over the toxic documents per
    iteration. A token whose odds come only from co-occurrence, such as any word in a toxic text
    with many near-duplicates, gets a lower activation probability on every iteration.
    """
    candidates, metrics = materialize_with_metrics(
        candidates, bytes=f"nvl(sum(octet_length(token) + {NARROW_ROW_BYTES}), 0)"
    )
    table = candidates.toArrow()
    if not len(table):
        return table
    causes, cause_indices = np.unique(table["cause"].to_numpy(), return_inverse=True)
    documents = (
        join_lookup(
            toxic_occurrences, candidates, ["token"], lookup_bytes=metrics["bytes"]
        )
        .where("fold != without")
        .groupBy("without", "document")
        .agg(F.collect_set("cause").alias("causes"))
    )

    def sum_inverse_probs(
        dataset: MultiPassTable, cause_probs: np.ndarray
    ) -> np.ndarray:
        """For each cause, sum 1 / P(toxic) over the documents that contain it."""

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            document = batch["causes"].value_parent_indices().to_numpy()
            cause = causes.searchsorted(batch["causes"].flatten().to_numpy())
            with np.errstate(divide="ignore"):
                toxic_probs = -np.expm1(
                    np.bincount(document, np.log1p(-cause_probs[cause]))
                )
            return np.bincount(cause, 1 / toxic_probs[document], len(causes))

        return dataset.total(aggregate_batch, len(causes))

    with cached(materialize(documents.select("causes"))) as causes_df:
        dataset = MultiPassTable(causes_df)
        toxic_counts = sum_inverse_probs(dataset, np.ones(len(causes)))
        clean_counts = np.bincount(cause_indices, table["own_clean"].to_numpy())
        smoothed_counts = (1 + BACKGROUND_PROBABILITY) * (
            toxic_counts + clean_counts
        ) + PRIOR_DOCUMENTS
        cause_probs = toxic_counts / smoothed_counts
        for _ in range(BLAME_STEPS):
            cause_probs = (
                cause_probs * sum_inverse_probs(dataset, cause_probs) / smoothed_counts
            )
    return table.filter(cause_probs[cause_indices] >= MIN_BLAME)


def _build_lexicon(selected: pa.Table, total: _Totals) -> Lexicon:
    oov_counts = np.array(total) - [
        selected[f"own_{name}"].to_numpy().sum() for name in _LABELS
    ]
    log_clean, log_toxic = np.log(
        oov_counts / [1 - total.share, total.share] + PRIOR_DOCUMENTS
    )
    oov_log_odds = min(float(log_toxic - log_clean), 0.0)
    return Lexicon(
        selected["token"].to_pylist(), selected["log_odds"].to_numpy(), oov_log_odds
    )
