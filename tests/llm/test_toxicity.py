"""Test maximal segment search against brute force, and toxicity scores on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose
from zonelab.llm import queries
from zonelab.llm.segments import ExtremeValueLaw, maximal_segments
from zonelab.llm.toxicity import score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up words that stand in for toxic terms.
INSULTS = ["zorgle", "blärgh", "snivvet", "grubnik"]


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def naive_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for b in range(len(scores) + 1) for a in range(b)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b - 1, sum(scores[a:b]))
    return [
        *naive_maximal_segments(scores[:a], offset),
        best,
        *naive_maximal_segments(scores[b:], offset + b),
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, (prose if n % 5 else insulting)(n, 30 + n)) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    docs += (
        [(400 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
        + docs[:9]
        + [(None, "no id")]
    )
    labels += [(400 + n, 0) for n in range(20)] + [(1, 1), (2, None), (None, 1), (3, 7)]
    return train_toxicity(
        spark.createDataFrame(docs, DOCS_SCHEMA),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
@settings(max_examples=500, deadline=None)
def test_maximal_segments_match_brute_force(scores):
    segments = maximal_segments(
        [(n, s) for n, s in enumerate(scores) if s > 0], drift=-2
    )
    assert [(s.first, s.last, s.score) for s in segments] == naive_maximal_segments(
        scores
    )


def test_p_values_of_random_segments_are_calibrated(frame):
    rng = random.Random(1)
    lengths = [rng.choice([200, 2000]) for _ in range(1500)]
    scores = [[2 + rng.expovariate(0.6) for _ in range(n // 100)] for n in lengths]
    distribution = ExtremeValueLaw.fit(
        frame("scores array<double>, tokens long", zip(scores, lengths)), 2.0
    )
    max_scores_df = frame("score double, tokens long", zip(map(max, scores), lengths))
    is_significant = (distribution.p_value(F.col("score"), F.col("tokens")) < 0.1).cast(
        "int"
    )
    for _, rejection_rate in (
        max_scores_df.groupBy("tokens").agg(F.avg(is_significant)).collect()
    ):
        assert rejection_rate == pytest.approx(0.1, abs=0.035)


def test_classifies_unseen_documents_of_any_length(frame, model):
    sizes = [5, 40, 400, 20_000] * 5
    rows = [
        (label, generate_text(1000 + n, size))
        for n, size in enumerate(sizes)
        for label, generate_text in enumerate((prose, insulting))
    ]
    scored = score_toxicity(frame(DOCS_SCHEMA, rows), model).collect()
    assert [int(row.toxicity >= 0.5) for row in scored] == [
        row.doc_id for row in scored
    ]


def test_lexicon_excludes_benign_words_from_near_duplicate_toxic_documents(frame):
    benign_text = "walnut harbor ledger"
    docs = [(n, f"{prose(n, 60)} {benign_text if n < 3 else ''}") for n in range(400)]
    docs += [(400 + n, insulting(n, 60)) for n in range(40)]
    docs += [(500 + n, f"{insulting(77, 60)} {benign_text} {n}") for n in range(60)]
    labels = frame(LABELS_SCHEMA, [(n, int(n >= 400)) for n, _ in docs])
    terms = set(train_toxicity(frame(DOCS_SCHEMA, docs), labels).lexicon.terms)
    assert terms >= set(INSULTS)
    assert terms.isdisjoint(benign_text.split())


def test_scores_use_whole_tokens_and_match_manual_calculation(frame):
    # Synthetic toxic terms: four frequent words, and one with many variants that each occur once.
    variants = [f"zorgle{suffix}" for suffix in "abcdefgh"]
    insults = [*["pathetic worthless", "moron idiot"] * 15, *variants]
    docs = [f"this is {insult} you know{'!' * n}" for n, insult in enumerate(insults)]
    docs += [f"this is {prose(n, 4)} you know" for n in range(400)]
    labels = frame(
        LABELS_SCHEMA, [(n, int(n < len(insults))) for n in range(len(docs))]
    )
    model = train_toxicity(frame(DOCS_SCHEMA, enumerate(docs)), labels)

    toxic_counts, clean_counts = (
        Counter(
            token
            for text in set(texts)
            for token in set(re.findall(r"\w+", text.lower()))
        )
        for texts in (docs[: len(insults)], docs[len(insults) :])
    )
    prior = toxic_counts.total() / (toxic_counts + clean_counts).total()

    def log_odds(toxic_doc_count: float, clean_doc_count: float) -> float:
        return math.log(
            (toxic_doc_count / prior + 1) / (clean_doc_count / (1 - prior) + 1)
        )

    lexicon = {
        t: log_odds(toxic_counts[t] + 6 * (t in variants), 0)
        for t in " ".join(insults).split()
    }
    drift = log_odds(
        toxic_counts.total() - sum(map(toxic_counts.get, lexicon)), clean_counts.total()
    )
    assert dict(zip(*model.lexicon[:2])) == pytest.approx(lexicon)
    assert model.lexicon.drift == pytest.approx(drift)

    benign_texts = [
        "The path is worth the walk.",
        "An idiom from Morocco",
        "zorgles and zorg",
    ]
    texts = [
        *benign_texts,
        "You worthless IDIOT",
        f"moron {prose(1, 50)} zorglea or so zorgleb",
    ]
    expected = []
    for text in texts:
        scores = [
            lexicon.get(token, drift) for token in re.findall(r"\w+", text.lower())
        ]
        rates = (
            math.exp(model.law.log_rate - model.law.decay * s[2])
            for s in naive_maximal_segments(scores)
        )
        evidence = sum(math.log1p(1 / (len(scores) * rate)) for rate in rates)
        expected.append(
            1 / (1 + math.exp(-model.intercept) * (1 + evidence) ** -model.slope)
        )
    actual = [
        row.toxicity
        for row in score_toxicity(frame(DOCS_SCHEMA, enumerate(texts)), model).collect()
    ]
    assert actual == pytest.approx(expected)
    assert [score >= 0.5 for score in actual] == [False, False, False, True, True]


def test_toxic_passages_in_long_text_use_code_point_offsets(frame, model):
    passages = ["Zorgle, you blärgh and snivvet", "GRUBNIK! grubnik zorgle"]
    filler = f" \U0001f600 {prose(7, 20_000)} "
    text = filler.join(["", *passages])
    (row,) = score_toxicity(frame(DOCS_SCHEMA, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.toxic_passages] == passages
    assert row.toxicity > 0.9


def test_scoring_handles_edge_case_texts_and_column_name_collisions(frame, model):
    docs = frame(DOCS_SCHEMA, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    scored = score_toxicity(
        docs.selectExpr("*", "'x' AS toxicity", "1 AS _spare"), model
    ).collect()
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 < r.toxicity < 0.1 and r.toxic_passages == [] and r["_spare"] == 1
        for r in scored
    )
    assert score_toxicity(frame(DOCS_SCHEMA, []), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(frame):
    docs = frame(DOCS_SCHEMA, [(1, insulting(1, 50)), (2, None)])
    first, second = score_toxicity(
        docs, train_toxicity(docs, frame(LABELS_SCHEMA, []))
    ).collect()
    assert first.toxicity == second.toxicity < 0.5


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = queries.read_table(spark, sample_dir, "labels")
    scored = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored
    )
    y_true = dict(labels.select("doc_id", "toxic").collect())
    correct = [
        r.predicted == y_true[r.doc_id]
        for r in scored
        if r.held_out and r.doc_id in y_true
    ]
    assert sum(correct) >= 0.95 * len(correct)

    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample_dir, "documents").drop("lang", "source")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == scored
