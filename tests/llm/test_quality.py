"""Test CRF inference against brute-force enumeration, and quality scores on held-out documents."""

import re
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose
from zonelab.llm import queries
from zonelab.llm.batches import TextBatch
from zonelab.llm.chain_crf import ChainBatch
from zonelab.llm.line_features import extract_line_features
from zonelab.llm.quality import keep_good_documents, score_quality, train_quality

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, chosen by seed."""
    corrupt = [lambda w: f"{w.upper()}!!", lambda w: f"{w}###", lambda w: "buy"][
        seed % 3
    ]
    return "\n".join(
        " ".join(map(corrupt, line.split())) for line in prose(seed, words).split("\n")
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, prose(n, 3 + n) if n % 4 else f"{prose(n, 6)}\n{junk(n, 20 + n)}")
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (300, 1),
    ]
    docs += [*docs[:9], (300, None), (None, "no id")]
    return train_quality(
        spark.createDataFrame(docs, DOCS_SCHEMA),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def naive_features(line: bytes, previous_lines: list[bytes]) -> list[float]:
    words = line.split()
    letter = rb"[A-Za-z\x80-\xff]"
    non_space_bytes = len(b"".join(words))
    symbols = rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"
    patterns = (
        rb"[A-Z]",
        letter,
        rb"\d",
        rb"[.,;:'\"()-]",
        rb"[!?]",
        symbols,
        rb"(\S)(?=\1)",
    )
    word_counts = (
        sum(left == right for left, right in pairwise(words)),
        len(words) - len(set(words)),
        sum(len(word) <= 3 and bool(re.match(letter, word)) for word in words),
        sum(not re.match(letter, word) for word in words),
        sum(not re.match(letter, word[-1:]) for word in words),
        sum(word[:1].isupper() for word in words),
    )
    return [
        *(
            len(re.findall(pattern, line)) / (non_space_bytes + 8)
            for pattern in patterns
        ),
        *(count / (len(words) + 2) for count in word_counts),
        *np.log([len(words), non_space_bytes / len(words)]),
        *(line[:1].isupper(), line.endswith((b".", b"?")), line in previous_lines),
    ]


def test_line_features_match_naive_implementation():
    texts = [
        f"{prose(n, 30)}\n {junk(n, 20)}\n\n{prose(n, 30)}" for n in range(6)
    ] + EDGE_CASE_TEXTS[1:]
    expected, lengths, bounds = [], [], [0]
    for text in texts:
        lines = [line.strip() for line in text.encode().split(b"\n") if line.strip()]
        expected += [naive_features(line, lines[:n]) for n, line in enumerate(lines)]
        lengths += map(len, lines)
        bounds.append(len(expected))
    features, *lengths_and_bounds = extract_line_features(TextBatch(pa.array(texts)))
    assert features == pytest.approx(np.array(expected))
    assert list(map(list, lengths_and_bounds)) == [lengths, bounds]


def test_forward_backward_matches_enumeration():
    bounds = np.array([0, 0, 1, 6, 6, 9])
    coupling = 1.3
    unary_scores = np.random.default_rng(1).normal(0, 2, 9)
    marginals, log_partition, agreements = [], 0, 0
    for start, end in pairwise(bounds):
        labellings = np.array(list(product((0, 1), repeat=end - start)))
        agreement_counts = (np.diff(labellings) == 0).sum(axis=1)
        weights = np.exp(
            labellings @ unary_scores[start:end] + coupling * agreement_counts
        )
        marginals += list(weights @ labellings / weights.sum())
        log_partition += np.log(weights.sum())
        agreements += weights @ agreement_counts / weights.sum()
    actual = ChainBatch(bounds).infer(unary_scores, coupling)
    assert [*actual.marginals, *actual[1:]] == pytest.approx(
        [*marginals, log_partition, agreements]
    )


def test_training_uses_neighbour_features_only_within_a_chain():
    chains = ChainBatch(np.arange(0, 2001, 10))
    features = np.random.default_rng(2).normal(size=(2000, 1))
    inputs = chains.with_neighbours(features)
    assert not inputs[::10, 1].any() and not inputs[9::10, 2].any()
    weights, _ = chains.fit(inputs, (inputs[:, 1] > 0).astype(float), penalty=1)
    assert chains.fields(features, weights) == pytest.approx(inputs @ weights)
    current_weight, previous_weight, next_weight, _ = weights
    assert previous_weight > 10 * max(abs(current_weight), abs(next_weight))


def test_classifies_unseen_documents_of_any_length(frame, model):
    sizes = [8, 40, 400, 20_000] * 3
    rows = [
        (label, generate_text(1000 + n, size))
        for n, size in enumerate(sizes)
        for label, generate_text in enumerate((junk, prose))
    ]
    docs = frame(DOCS_SCHEMA, rows)
    assert all(
        (r.quality >= 0.5) == r.doc_id for r in score_quality(docs, model).collect()
    )
    assert keep_good_documents(docs, model).collect() == [row for row in rows if row[0]]


def test_lines_are_scored_individually_and_weighted_by_length(frame, model):
    texts = (prose(1, 80), junk(3, 20), junk(4, 9), prose(2, 40))
    lines = [" ".join(text.split()) for text in texts]
    (row,) = score_quality(
        frame(DOCS_SCHEMA, [(1, "\n \n".join(lines))]), model
    ).collect()
    assert [round(p) for p in row.line_quality] == [1, 0, 0, 1]
    assert row.good_share == pytest.approx(
        np.average(row.line_quality, 0, list(map(len, lines)))
    )


def test_edge_case_scores_are_independent_of_batch_size(frame, model, configure):
    docs = frame(
        DOCS_SCHEMA, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    ).selectExpr("*", "'x' AS Quality")
    single_batch_rows = score_quality(docs.coalesce(1), model).collect()
    assert [row.quality for row in single_batch_rows[:3]] == [0, 0, 0]
    assert all(0 <= row.quality <= 1 for row in single_batch_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert score_quality(docs, model).collect() == single_batch_rows
    assert score_quality(frame(DOCS_SCHEMA, []), model).collect() == []


@pytest.mark.parametrize(("labels", "kept"), [([], 2), ([(1, 1)], 2), ([(1, 0)], 0)])
def test_training_handles_empty_or_single_class_labels(frame, labels, kept):
    docs = frame(DOCS_SCHEMA, [(1, prose(1, 200)), (2, prose(2, 200)), (3, None)])
    assert (
        keep_good_documents(
            docs, train_quality(docs, frame(LABELS_SCHEMA, labels))
        ).count()
        == kept
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = queries.read_table(spark, sample_dir, "labels")
    scored = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored
    )
    y_true = dict(labels.select("doc_id", "quality").collect())
    correct = [
        r.predicted == y_true[r.doc_id]
        for r in scored
        if r.held_out and r.doc_id in y_true
    ]
    assert sum(correct) >= 0.98 * len(correct)

    flipped = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample_dir, "documents").drop("lang", "source")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scored
