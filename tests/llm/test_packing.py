"""Tests for lossless sequence packing and Hilbert curve ordering."""

import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, get_physical_plan, prose
from zonelab.llm import queries
from zonelab.llm.curve_order import hilbert_index
from zonelab.llm.packing import RANGE_SHIFT, assemble_sequences, pack_documents
from zonelab.llm.tokenizing import Vocabulary, tokenizer_path

TOKENIZER = tokenizer_path(queries.PACKING_TOKENIZER)


def encode_texts(texts) -> list[bytes]:
    token_ids = Vocabulary.read(TOKENIZER).load()([text or "" for text in texts])
    return [np.array([*ids, 0], "<u4").tobytes() for ids in token_ids]


def group_contiguous_chunks(pieces, key: str, offset_col: str) -> dict[int, list]:
    """Group pieces by key, asserting that each group's offsets are contiguous from zero."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key]].append(piece)
    for group in groups.values():
        assert [p[offset_col] for p in group] == [
            0,
            *accumulate(p.length for p in group),
        ][:-1]
    return groups


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, index.argsort()])).sum(axis=0) == 1).all()


@pytest.mark.parametrize("ranges", ["merged", "many"])
def test_edge_case_rows_round_trip_through_packing(
    frame, configure, monkeypatch, ranges
):
    monkeypatch.setattr(
        "zonelab.llm.packing.MIN_RANGE_ROWS", 500 if ranges == "merged" else 1
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 5000)]),
        (50, "twin"),
        (50, "twin"),
        (None, "no id"),
    ]
    docs = frame(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS curve_key", "2 AS salt", "NULL AS offset"
    )
    packed_df = pack_documents(docs, TOKENIZER, sequence_length=16)
    pieces = packed_df.collect()

    documents = group_contiguous_chunks(pieces, "doc_place", "start").values()
    reassembled = Counter(
        (group[0].doc_id, b"".join(p.ids for p in group)) for group in documents
    )
    assert reassembled == Counter(
        zip((row[0] for row in rows), encode_texts(row[1] for row in rows))
    )
    assert all(
        group[0].doc_tokens == sum(p.length for p in group) for group in documents
    )

    sequences = group_contiguous_chunks(pieces, "sequence_id", "offset")
    for row in assemble_sequences(packed_df).collect():
        assert row.ids == b"".join(piece.ids for piece in sequences[row.sequence_id])
        assert sum(row.lengths) == 16 or row.sequence_id + 1 not in sequences


def naive_hilbert_key(text: str) -> int:
    """Return the Hilbert index of a random projection of the text's dense hashed word counts."""
    vector = np.zeros(2**14)
    multiplier = 0x9E3779B97F4A7C15
    for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()):
        affixes = word[:8], word[-8:].rjust(8, b"\0")
        prefix, suffix = (int.from_bytes(affix, "little") for affix in affixes)
        vector[(prefix * multiplier ^ suffix) * multiplier % 2**64 >> 50] += 1
    vector = np.log1p(vector) / (np.linalg.norm(np.log1p(vector)) or 1)
    point = np.random.default_rng(42).standard_normal((4, 2**14)) @ vector
    cell = (2**15 * (1 + np.tanh(0.85 * point)) / 2).astype(np.int64)
    return int(hilbert_index(cell[:, None], 15)[0])


def test_order_and_split_points_match_naive_packer(frame, configure):
    configure("spark.sql.shuffle.partitions", 1)
    texts = [
        *(prose(n % 50, 3 + n % 50) for n in range(60)),
        "",
        "Größe 12 supercalifragilistic",
    ]
    token_counts = [len(ids) // 4 for ids in encode_texts(texts)]
    expected = []
    position = 0
    for doc_id in sorted(range(len(texts)), key=lambda n: naive_hilbert_key(texts[n])):
        for token_index in range(token_counts[doc_id]):
            if token_index == 0 or position % 32 == 0:
                expected.append([*divmod(position, 32), doc_id, token_index, 0])
            expected[-1][-1] += 1
            position += 1
    packed_df = pack_documents(
        frame(DOCS_SCHEMA, enumerate(texts)), TOKENIZER, sequence_length=32
    )
    actual = packed_df.select(
        "sequence_id", "offset", "doc_id", "start", "length"
    ).collect()
    assert sorted(map(list, actual)) == expected


def test_empty_input_produces_no_pieces(frame):
    assert pack_documents(frame(DOCS_SCHEMA, []), TOKENIZER).collect() == []


def test_similar_documents_are_packed_adjacently(frame):
    topics = [" ".join(f"w{topic}x{n}" for n in range(200)) for topic in range(10)]
    docs = frame(
        DOCS_SCHEMA, [(n, f"{topics[n % 10]} {prose(n, 5)}") for n in range(200)]
    )
    ordered = (
        pack_documents(docs, TOKENIZER)
        .where("start = 0")
        .orderBy("doc_place")
        .collect()
    )
    assert [row.curve_key for row in ordered] == sorted(
        row.curve_key for row in ordered
    )
    assert sum(a.doc_id % 10 == b.doc_id % 10 for a, b in pairwise(ordered)) > 160


def test_duplicate_texts_are_distributed_across_range_partitions(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'the same text' AS text")
    range_sizes = Counter(
        p.doc_place >> RANGE_SHIFT for p in pack_documents(docs, TOKENIZER).collect()
    )
    assert max(range_sizes.values()) < 1000


def test_sample_corpus_is_packed_with_one_shuffle_and_minimal_padding(
    spark, sample_dir
):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    token_ids = dict(
        zip((row.doc_id for row in docs), encode_texts(row.text for row in docs))
    )
    result = queries.packed_pieces(spark, sample_dir)
    assert (
        get_physical_plan(result).count("Exchange")
        == get_physical_plan(result).count("ArrowEvalPython")
        == 1
    )
    pieces = result.collect()
    assert sorted(pieces) == sorted(queries.packed_pieces(spark, sample_dir).collect())
    assert group_contiguous_chunks(pieces, "doc_id", "start").keys() == token_ids.keys()
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(
            token_ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)]
        )
    sequences = group_contiguous_chunks(pieces, "sequence_id", "offset").values()
    sizes = [sum(p.length for p in group) for group in sequences]
    assert (max(sizes), 4 * sum(sizes)) == (1024, sum(map(len, token_ids.values())))
    assert sum(sizes) > 0.995 * 1024 * len(sizes)
