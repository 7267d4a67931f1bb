"""Count the tokens in full texts using Arrow UDFs that return only the counts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonelab.llm.batches import (
    BATCH_BYTES,
    TextBatch,
    bounds_from_lengths,
    batched_text_udf,
)
from zonelab.llm.columns import sanitize_text
from zonelab.llm.tokenizing import SegmentEncoder, Vocabulary

# Latin and Cyrillic letters whose normalization does not depend on adjacent letters from this set.
LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øį", "ıſ", "Ѐџ")
LETTERS = [
    chr(code)
    for first, last in LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
]

# Most prose segments: whitespace, a word, and an optional punctuation mark that is its own token.
TRAILING_PUNCTUATION = ".,:;!?"
PLAIN_WORD = rf"^[\n ]*[{''.join(map('-'.join, LETTER_RANGES))}]{{1,60}}[{TRAILING_PUNCTUATION}]?$"

# The plain-word fast path is enabled only if it matches the library's counts on all these probes.
WORD_PROBES = [
    *(f" Th{letter}ere{letter}" for letter in LETTERS),
    *(f"\n\n inFormation{punctuation}" for punctuation in TRAILING_PUNCTUATION),
]


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to each row, without a shuffle.

    ``tokenizer`` is the path to a tokenizers or sentencepiece file. No special tokens are added,
    and special-token strings within a text get the library's default handling. Rows are processed
    in batches of ``batch_bytes``, and texts are split at boundaries that preserve tokenization, so
    long texts are counted in full with little memory. Runs without whitespace are split before
    punctuation if the tokenizer allows it, which sentencepiece does not.

    Null and empty texts have zero bytes and zero tokens. Every row is counted independently,
    including duplicates and rows with nulls in other columns. Empty input returns an empty result.
    The new columns overwrite existing columns with the same names.
    """
    vocabulary = Vocabulary.read(tokenizer)
    count_udf = batched_text_udf(
        lambda: TokenCounter(vocabulary).count, "long", batch_bytes
    )
    text = sanitize_text(text_column)
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count_udf(text)}
    )


class TokenCounter:
    """Counts tokens across the batches of one task.

    Tokenizers spend most of their time on normalization and pre-tokenization. If the tokenizer
    encodes words independently of surrounding whitespace, plain words take a fast path: they are
    mapped to its alphabet and passed directly to its model.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._library = SegmentEncoder(vocabulary, keep=len)
        fast_counter = _word_counter(vocabulary)
        probes = pa.array(WORD_PROBES)
        self.by_words = bool(fast_counter) and [
            *fast_counter(probes)
        ] == self._library.results(probes)
        self._count_plain = fast_counter if self.by_words else self._library.results

    def count(self, texts: TextBatch) -> pa.Array:
        """Return the number of tokens in each text."""
        starts, ends = self._library.cuts.segments(texts)
        segments, segment_indices = texts.distinct(starts, ends)
        is_plain = np.asarray(pc.match_substring_regex(segments, PLAIN_WORD), bool)
        token_counts = np.empty(len(segments), np.int64)
        token_counts[is_plain] = self._count_plain(segments.filter(is_plain))
        token_counts[~is_plain] = self._library.results(segments.filter(~is_plain))
        return pa.array(
            np.diff(
                bounds_from_lengths(token_counts[segment_indices])[
                    texts.span_bounds(starts)
                ]
            )
        )


def _word_counter(vocabulary: Vocabulary) -> Callable[[pa.Array], np.ndarray] | None:
    """Build a fast token counter for plain words, or return None if the tokenizer is unsupported.

    Requires a BPE model with an end-of-word suffix and no added token that can occur in a word.
    """
    if vocabulary.suffix != ".json":
        return None
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    model = tokenizer.model
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        not getattr(model, "end_of_word_suffix", None)
        or normalizer is None
        or pre_tokenizer is None
    ):
        return None
    if any(
        "<" not in token.content
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None

    def normalize_letter(letter: str) -> str:
        parts = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
        return "".join(part for part, _ in parts)

    translation_table = {ord(letter): normalize_letter(letter) for letter in LETTERS}

    def count_word_tokens(segments: pa.Array) -> np.ndarray:
        stripped = pc.ascii_rtrim(segments, TRAILING_PUNCTUATION)
        words = pc.ascii_lower(pc.ascii_ltrim_whitespace(stripped)).dictionary_encode()
        normalized = words.dictionary.to_numpy(zero_copy_only=False, writable=True)
        is_non_ascii = ~np.asarray(pc.string_is_ascii(words.dictionary), bool)
        normalized[is_non_ascii] = [
            word.translate(translation_table) for word in normalized[is_non_ascii]
        ]
        token_counts = np.fromiter(
            map(len, map(model.tokenize, normalized)), np.int64, len(normalized)
        )
        has_punctuation = np.asarray(pc.not_equal(stripped, segments), bool)
        return token_counts[words.indices.to_numpy()] + has_punctuation

    return count_word_tokens
