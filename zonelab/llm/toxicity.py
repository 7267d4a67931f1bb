"""Score text toxicity using maximal scoring segments.

A scan over per-token log-odds finds every high-scoring passage. An extreme-value distribution gives
each passage's significance relative to a non-toxic text of the same length, so a short insult is
still detected in a long document, while length alone does not make a document toxic.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.llm.columns import unused_column_name, sanitize_text
from zonelab.llm.lexicon import Lexicon
from zonelab.llm.lexicon_training import MIN_LOG_ODDS, learn_lexicons
from zonelab.llm.segments import ExtremeValueLaw
from zonelab.llm.training import fit_logistic, labelled_texts
from zonelab.runtime import materialize

FOLDS = 5

# (evidence, label) pseudo-observations added to every calibration. They dominate the fit only when
# labels are scarce.
ANCHORS = ((0.0, 0), (0.0, 0), (20.0, 1))


class ToxicityModel(NamedTuple):
    """Token scores, the segment null distribution, and a linear log-evidence to log-odds map."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = 20_000,
) -> ToxicityModel:
    """Train a model on up to ``max_documents`` labelled documents, where label 1 means toxic.

    The lexicon contains every whole token that the sample shows to be toxic. The null distribution
    and calibration are fitted on out-of-fold segments, matching how unseen documents are scored.
    Null and conflicting labels are ignored. Unless both classes are present, all texts get the same
    score, which is below 0.5 if there are no labels at all.
    """
    labelled = labelled_texts(
        docs, labels, label_column, max_documents, id_column, text_column
    )
    sample = materialize(
        labelled.selectExpr("*", f"int(pmod(xxhash64(text), {FOLDS})) AS fold")
    )
    lexicons = learn_lexicons(sample, FOLDS)

    def score_held_out_fold(fold: int) -> DataFrame:
        scan_result = lexicons[fold].segments(F.col("text"))
        scanned = sample.where(F.col("fold") == fold).select(
            "label", scan_result.alias("found")
        )
        return scanned.selectExpr(
            "label", "found.tokens", "found.segments.score AS scores"
        )

    held_out_scores = materialize(
        reduce(DataFrame.union, map(score_held_out_fold, range(FOLDS)))
    )
    null_distribution = ExtremeValueLaw.fit(
        held_out_scores.where("label = 0"), MIN_LOG_ODDS
    )

    # Safe to collect: one evidence value per document in the bounded sample.
    evidence_rows = held_out_scores.select(
        null_distribution.evidence(F.col("scores"), F.col("tokens")), "label"
    ).collect()
    evidence, targets = np.array(sorted([*ANCHORS, *map(tuple, evidence_rows)])).T
    features = np.column_stack((np.log1p(evidence), np.ones_like(evidence)))
    return ToxicityModel(
        lexicons[-1], null_distribution, *fit_logistic(features, targets, 0.01).tolist()
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    significance: float = 0.01,
) -> DataFrame:
    """Add ``toxicity``, the probability of the toxic label, and ``toxic_passages``.

    The passages are all maximal segments whose ``p_value`` is at most ``significance``, in order,
    with their ``score`` and their ``start`` and exclusive ``end`` in code points. Both columns
    depend only on the text, which is scanned in full in linear time, without a shuffle.

    Null and empty texts have no passages and score the same as any text with no lexicon matches.
    Identical texts get identical results regardless of other columns, and empty input returns an
    empty result. The new columns overwrite existing columns with the same names.
    """
    temp_column = unused_column_name(docs)
    num_tokens = F.col(temp_column)["tokens"]
    segments = F.col(temp_column)["segments"]

    def add_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", model.law.p_value(segment["score"], num_tokens)
        )

    evidence = model.law.evidence(segments["score"], num_tokens)
    output_columns = {
        "toxicity": 1 / (1 + F.exp(-model.slope * F.log1p(evidence) - model.intercept)),
        "toxic_passages": F.filter(
            F.transform(segments, add_p_value),
            lambda passage: passage["p_value"] <= significance,
        ),
    }
    scanned = docs.withColumn(
        temp_column, model.lexicon.segments(sanitize_text(text_column))
    )
    return scanned.withColumns(output_columns).drop(temp_column)
