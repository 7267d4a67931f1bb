"""A lexicon of per-token toxicity log-odds, used to find high-scoring segments of a text.

A token is a whole word, lowercased. Tokens that are not in the lexicon get a default score.
"""

from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from zonelab.llm.batches import WORD_BYTES, TextBatch, segment_ids, batched_text_udf
from zonelab.llm.segments import maximal_segments

OUTER_PUNCTUATION = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"

SEGMENTS_TYPE = (
    "tokens long, segments array<struct<start: long, end: long, score: double>>"
)


class Lexicon(NamedTuple):
    """Terms that indicate toxicity, their log-odds, and the score of other tokens (``drift``)."""

    terms: list[str]
    log_odds: np.ndarray
    drift: float

    def segments(self, text: Column) -> Column:
        """Return the token count (``tokens``) and maximal ``segments``, as code point offsets."""
        return batched_text_udf(lambda: self._scan, SEGMENTS_TYPE)(text)

    def _scan(self, texts: TextBatch) -> pa.Array:
        starts, ends = texts.runs(WORD_BYTES[texts.bytes])
        words, word_ids = texts.distinct(starts, ends)
        term_indices = pc.index_in(
            _tokens(words), pa.array(self.terms, pa.large_string())
        )
        scores = np.append(self.log_odds, 0)[
            term_indices.fill_null(len(self.terms)).to_numpy()
        ][word_ids]

        bounds = texts.span_bounds(starts)
        segments_by_row = [[] for _ in range(len(texts))]
        for row, hits in groupby(
            np.flatnonzero(scores), segment_ids(bounds).__getitem__
        ):
            byte_offset, char_offset = texts.bounds[row], 0
            scored_tokens = ((hit - bounds[row], scores[hit]) for hit in hits)
            for segment in maximal_segments(scored_tokens, self.drift):
                byte_start = starts[bounds[row] + segment.first]
                byte_end = ends[bounds[row] + segment.last]
                char_start = char_offset + _count_code_points(
                    texts.bytes[byte_offset:byte_start]
                )
                byte_offset = byte_end
                char_offset = char_start + _count_code_points(
                    texts.bytes[byte_start:byte_end]
                )
                segments_by_row[row].append((char_start, char_offset, segment.score))

        segment_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
        )
        columns = [np.diff(bounds), pa.array(segments_by_row, pa.list_(segment_type))]
        return pa.StructArray.from_arrays(columns, ["tokens", "segments"])


def distinct_tokens(text: Column) -> Column:
    """Return the distinct tokens of a text."""
    return batched_text_udf(lambda: _distinct_tokens, "array<string>")(text)


def _tokens(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), OUTER_PUNCTUATION, "")


def _distinct_tokens(texts: TextBatch) -> pa.Array:
    starts, ends = texts.runs(WORD_BYTES[texts.bytes])
    words, word_ids = texts.distinct(starts, ends)
    tokens = _tokens(words).dictionary_encode()
    packed_keys = (
        segment_ids(texts.span_bounds(starts)) << 32
        | tokens.indices.to_numpy()[word_ids]
    )
    unique_keys, _ = np.unique(packed_keys, return_counts=True)
    bounds = np.searchsorted(unique_keys >> 32, np.arange(len(texts) + 1))
    values = tokens.dictionary.take(unique_keys & 2**32 - 1).cast(pa.string())
    return pa.ListArray.from_arrays(bounds, values)


def _count_code_points(content: np.ndarray) -> int:
    return int(np.count_nonzero(content & 0xC0 != 0x80))
