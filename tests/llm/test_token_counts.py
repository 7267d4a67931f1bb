"""Test token counts and segmented encoding against the tokenizer libraries run on unsplit text."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, get_physical_plan, prose
from zonelab.llm import queries
from zonelab.llm.batches import TextBatch, slice_by_bytes
from zonelab.llm.token_counts import (
    TRAILING_PUNCTUATION,
    LETTERS,
    TokenCounter,
    count_tokens,
)
from zonelab.llm.tokenizing import (
    PUNCTUATION_BOUNDARY,
    IdEncoder,
    SegmentEncoder,
    Vocabulary,
    tokenizer_path,
)

FRAGMENTS = [*" \n\t\r'sa.1Z", "  ", "'ll", "<|endoftext|>", *"é\u0301  ▁Σ"]


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def tokenizer(request) -> str:
    return tokenizer_path(request.param)


def batch_encode(encoder: IdEncoder, texts: list[str]) -> list[list[int]]:
    ids, bounds = encoder.encode(TextBatch(pa.array(texts)))
    return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def test_segmented_encoding_matches_reference(tokenizer):
    vocabulary = Vocabulary.read(tokenizer)
    segment_encoder = SegmentEncoder(vocabulary, keep=list)
    reference_encode = vocabulary.load()
    id_encoder = IdEncoder(vocabulary)
    assert segment_encoder.cuts.at

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    @settings(max_examples=400, deadline=None)
    def check(texts):
        ids, codes, bounds = segment_encoder.encode(TextBatch(pa.array(texts)))
        actual = [
            sum((ids[code] for code in codes[a:b]), [])
            for a, b in zip(bounds, bounds[1:])
        ]
        assert actual == reference_encode(texts) == batch_encode(id_encoder, texts)

    check()


def test_encoding_matches_reference_for_code_points_through_cyrillic(tokenizer):
    vocabulary = Vocabulary.read(tokenizer)
    text = " ".join(f"a{c}1{c}.{c} {c}{c}'s" for c in map(chr, range(0x530)))
    ids, codes, _ = SegmentEncoder(vocabulary, keep=list).encode(
        TextBatch(pa.array([text]))
    )
    assert [[i for code in codes for i in ids[code]]] == vocabulary.load()([text])
    assert batch_encode(IdEncoder(vocabulary), [text]) == vocabulary.load()([text])


def test_splitting_after_unicode_whitespace_preserves_token_ids(tokenizer):
    vocabulary = Vocabulary.read(tokenizer)
    chars = map(
        chr, [0x1680, 0x180E, *range(0x2000, 0x2070), *range(0x3000, 0x3100), 0xFEFF]
    )
    text = (
        "".join(f"a {char} b{char}  c\n{char}\n\n" for char in chars)
        + "一句话。\n" * 500
    )
    ids, codes, _ = SegmentEncoder(vocabulary, keep=list).encode(
        TextBatch(pa.array([text]))
    )
    assert [[i for code in codes for i in ids[code]]] == vocabulary.load()([text])
    assert batch_encode(IdEncoder(vocabulary), [text]) == vocabulary.load()([text])
    assert tokenizer.endswith(".model") or max(map(len, ids)) < 30


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_splitting_before_punctuation_preserves_token_ids(name):
    reference_encode = Vocabulary.read(tokenizer_path(name)).load()
    fragments = [
        *FRAGMENTS,
        "<|startoftext|>",
        *'!"#%&()*+,/:;=?{}-、。，あ你\u0338\u3099',
    ]

    @given(st.lists(st.sampled_from(fragments), min_size=20).map("".join))
    @settings(max_examples=500, deadline=None)
    def check(text):
        assert [
            sum(reference_encode(re.split(PUNCTUATION_BOUNDARY, text)), [])
        ] == reference_encode([text])

    check()


def test_long_runs_without_whitespace_are_encoded_in_segments(tokenizer, monkeypatch):
    vocabulary = Vocabulary.read(tokenizer)
    lengths = []
    reference_encode = vocabulary.load()

    def encode_spy(strings: list[str]) -> list[list[int]]:
        lengths.extend(map(len, strings))
        return reference_encode(strings)

    monkeypatch.setattr(Vocabulary, "load", lambda _: encode_spy)
    minified = "".join(f'f{n}(a,"it\'s");<|endoftext|>' for n in range(3000))
    text = f"before {minified} between {'一句话，又一句。' * 5000} after"
    ids, codes, _ = SegmentEncoder(vocabulary, keep=list).encode(
        TextBatch(pa.array([text]))
    )
    assert [[i for code in codes for i in ids[code]]] == reference_encode([text])
    assert (max(lengths) < 5000) == tokenizer.endswith(".json")


def test_plain_word_token_counts_match_reference(tokenizer):
    vocabulary = Vocabulary.read(tokenizer)
    counter = TokenCounter(vocabulary)
    reference_encode = vocabulary.load()
    assert counter.by_words == tokenizer.endswith("word_bpe_49k.json")
    fragments = st.sampled_from(LETTERS) | st.sampled_from(
        [*FRAGMENTS, *TRAILING_PUNCTUATION, " The", " ß"]
    )

    def check(texts):
        assert counter.count(TextBatch(pa.array(texts))).to_pylist() == [
            *map(len, reference_encode(texts))
        ]

    check([" ".join(f"{first}{second}" for second in LETTERS) for first in LETTERS])
    check([f"{c} a{c}b. {c}{c},\n{c}!?" for c in map(chr, range(0x530))])
    given_texts = given(
        st.lists(st.lists(fragments).map("".join) | st.text(), min_size=1)
    )
    settings(max_examples=300, deadline=None)(given_texts(check))()


def test_added_token_counts_as_one_token():
    extended = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    extended.add_tokens(["kalomirentu"])
    counter = TokenCounter(Vocabulary(".json", extended.to_str().encode()))
    assert counter.count(TextBatch(pa.array(["a kalomirentu"]))).to_pylist() == [2]


def test_counts_match_reference_for_edge_case_long_and_duplicate_rows(frame, tokenizer):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000), "same", "same"]
    docs = frame(
        "text string, N_TOKENS string, n_bytes int", [(t, None, 1) for t in texts]
    )
    counts_df = count_tokens(docs, tokenizer, batch_bytes=100)
    reference_ids = Vocabulary.read(tokenizer).load()([text or "" for text in texts])
    expected = [
        (t, len(ids), len((t or "").encode())) for t, ids in zip(texts, reference_ids)
    ]
    assert counts_df.collect() == expected
    assert count_tokens(frame(DOCS_SCHEMA, []), tokenizer).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT string(X'61FF') AS text UNION ALL SELECT 'a\ufffd'")
    invalid, replaced = (
        count_tokens(docs, tokenizer_path("word_bpe_49k.json")).drop("text").collect()
    )
    assert invalid == replaced


def test_batches_are_balanced_by_bytes():
    strings = pa.array(["aa", "bb", "", "c" * 9, "d", "eee", "f"])
    batches = [(batch.start, batch.stop) for batch in slice_by_bytes(strings, 4)]
    assert batches == [(0, 3), (3, 4), (4, 6), (6, 7)]


def test_sample_corpus_tokens_are_counted_without_shuffle(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    reference_encode = Vocabulary.read(
        tokenizer_path(queries.COUNTING_TOKENIZER)
    ).load()
    lengths = map(len, reference_encode([row.text for row in docs]))
    expected = [
        (r.doc_id, len(r.text.encode()), n, n > 2048) for r, n in zip(docs, lengths)
    ]
    result = queries.document_token_counts(spark, sample_dir)
    assert sorted(result.collect()) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result)
