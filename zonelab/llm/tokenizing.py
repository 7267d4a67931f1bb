"""Encode texts segment by segment with a public tokenizer.

Texts are split at boundaries the tokenizer already uses: between a word and the following
whitespace or, in long runs without whitespace, between a word and punctuation. This keeps tokenizer
inputs small regardless of text length and lets each task encode a frequent segment only once. The
token ids match those the library returns for the full text.
"""

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from zonelab.llm.batches import (
    TextBatch,
    slice_by_bytes,
    bounds_from_lengths,
    byte_lookup_table,
)

Encode = Callable[[list[str]], list[list[int]]]

ID_BYTES = 4

# The libraries use on the order of a hundred bytes of memory per input byte in an encode call.
CALL_BYTES = 16 << 10

# Limits for the per-task encoding cache: number of segments, and characters per segment.
MAX_CACHED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_LENGTH = 40

# The two- or three-byte UTF-8 encodings of non-ASCII spaces and the sentencepiece space marker.
MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or chr(code) in "\N{MONGOLIAN VOWEL SEPARATOR}▁"
]

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Short segments with no special tokens, in scripts classified identically by all Unicode versions:
# Latin, Greek, Cyrillic, kana, common Han characters and Hangul. Each has leading but no trailing
# whitespace, so the boundaries between them are preserved when they are concatenated.
PLAIN_SEGMENT = (
    r"^[\n\x20]{1,8}"
    r"[\x21-\x3b\x3d-\x7e\x{c0}-\x{4ff}\x{3041}-\x{30ff}\x{4e00}-\x{9fa5}\x{ac00}-\x{d7a3}]{1,60}$"
)

# The boundary between a letter or digit and punctuation, common in minified code, data and East
# Asian prose. Punctuation that appears in special tokens is excluded.
PUNCTUATION_BOUNDARY = (
    r"(?<=[0-9A-Za-z\u3041-\u3096\u4e00-\u9fa5])"
    r"""(?=[\t\r!"#%&()*+,./:;=?{}、。，-])"""
)
LONG_SEGMENT_PART = re.compile(rf".{{4096,}}?{PUNCTUATION_BOUNDARY}|.+", re.DOTALL)
PUNCTUATION_PROBE = (
    'f(a1,"b");x=3.14+y/2-z?q={k:v}\tIt\'s\r\n你好，世界。<|endoftext|>c!!'
)

# A split rule is used only if it leaves the token ids of these texts unchanged.
PROBES = (
    "It's 12 o'clock.\nWe're done,  aren't we ?\n\n\tYes \n no ",
    " café \u0301x \u00a0 y\u2003 z 你好 世界 ΟΣ Α\r\nb",
    "a <|endoftext|> b  <|startoftext|>\nc </s> d <s> e▁ f ▁g",
)


class SplitRule(NamedTuple):
    """The whitespace delimiters to split on, and whether a split consumes its delimiter."""

    at: bytes
    swallows: bool = False

    def segments(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all segments. An empty text has none."""
        content = texts.bytes
        is_candidate = np.append(byte_lookup_table(self.at)[content], False)
        is_candidate[texts.bounds] = is_candidate[texts.bounds - 1] = False
        split_offsets = np.flatnonzero(is_candidate)
        third_last, second_last, last = (
            content.take(split_offsets - n, mode="clip").astype(int) for n in (3, 2, 1)
        )
        previous_char = (
            np.where(second_last < 0xC0, third_last << 16, 0) | second_last << 8 | last
        )
        split_offsets = split_offsets[
            (last > ord(" ")) & ~np.isin(previous_char, MULTIBYTE_SPACES)
        ]

        is_nonempty = np.diff(texts.bounds) > 0
        starts = np.concatenate(
            (texts.bounds[:-1][is_nonempty], split_offsets + self.swallows)
        )
        ends = np.concatenate((texts.bounds[1:][is_nonempty], split_offsets))
        return np.sort(starts, kind="stable"), np.sort(ends, kind="stable")


# Most granular first. A tokenizer that adds a prefix space needs the split to consume one.
SPLIT_RULES = (
    SplitRule(b" \n"),
    SplitRule(b" "),
    SplitRule(b" ", swallows=True),
    SplitRule(b""),
)


class Vocabulary(NamedTuple):
    """A tokenizer file's contents, serialized with each task so executors need no local copy.

    A byte-level BPE may also provide ``ranks`` in a ``.tiktoken`` file with the same base name.
    These produce the same token ids four times as fast, and are used for plain segments.
    """

    suffix: str
    content: bytes
    ranks: bytes = b""

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"Expected a tokenizer file ending in .json or .model, not {path}"
            )
        ranks_file = file.with_suffix(".tiktoken")
        return cls(
            file.suffix,
            file.read_bytes(),
            ranks_file.read_bytes() if ranks_file.exists() else b"",
        )

    def load(self) -> Encode:
        """Return a single-threaded batch encoder with no special tokens, truncation or padding."""
        if self.suffix == ".model":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda strings: processor.encode(strings, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda strings: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def load_ranks(self) -> Callable[[pa.Array], pa.Array]:
        """Return a tiktoken bulk encoder that maps each plain segment to its token ids as bytes."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {"<|endoftext|>": len(ranks)}
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        token_lengths = np.bincount([*ranks.values()], [*map(len, ranks)]).astype(
            np.int32
        )

        def encode(segments: pa.Array) -> pa.Array:
            batch = TextBatch(segments)
            ids = encoding.encode_to_numpy(
                batch.bytes.tobytes().decode(), disallowed_special=()
            )
            offsets = ID_BYTES * np.searchsorted(
                bounds_from_lengths(token_lengths[ids]), batch.bounds
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())]
            return pa.Array.from_buffers(pa.large_binary(), len(segments), buffers)

        return encode


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encodes the batches of one task. ``keep`` maps a segment's token ids to its result."""

    def __init__(self, vocabulary: Vocabulary, keep: Callable[[Sequence[int]], object]):
        self._encode = vocabulary.load()
        self._keep = keep
        self._remembered = {}
        self.cuts = next(rule for rule in SPLIT_RULES if self._is_safe(rule))
        split_ids = self._encode_parts(
            re.split(PUNCTUATION_BOUNDARY, PUNCTUATION_PROBE)
        )
        self.cuts_at_signs = split_ids == self._encode_parts([PUNCTUATION_PROBE])

    def encode(self, texts: TextBatch) -> tuple[list, np.ndarray, np.ndarray]:
        """Return distinct segments' results, each segment's index into them, and text offsets."""
        starts, ends = self.cuts.segments(texts)
        segments, segment_indices = texts.distinct(starts, ends)
        return self.results(segments), segment_indices, texts.span_bounds(starts)

    def results(self, segments: pa.Array) -> list:
        """Return the ``keep`` result for each segment, tokenizing only on a cache miss."""
        results = list(
            map(self._remembered.get, segments.to_numpy(zero_copy_only=False))
        )
        cache_misses = np.flatnonzero([result is None for result in results])
        for index, result in zip(
            cache_misses.tolist(), self._learn(segments.take(cache_misses))
        ):
            results[index] = result
        return results

    def _learn(self, segments: pa.Array) -> Iterator:
        for batch_slice in slice_by_bytes(segments, CALL_BYTES):
            strings = segments[batch_slice].to_numpy(zero_copy_only=False).tolist()
            if len(strings[0]) > CALL_BYTES and self.cuts_at_signs:
                yield self._keep(
                    self._encode_parts(LONG_SEGMENT_PART.findall(strings[0]))
                )
                continue
            results = list(map(self._keep, self._encode(strings)))
            if len(self._remembered) < MAX_CACHED_SEGMENTS:
                self._remembered.update(
                    entry
                    for entry in zip(strings, results)
                    if len(entry[0]) <= MAX_CACHED_SEGMENT_LENGTH
                )
            yield from results

    def _encode_parts(self, parts: Iterable[str]) -> Sequence[int]:
        ids = array("I")
        for part in parts:
            ids.extend(self._encode([part])[0])
        return ids

    def _is_safe(self, rule: SplitRule) -> bool:
        texts = TextBatch(pa.array(PROBES))
        segments, segment_indices = texts.distinct(*rule.segments(texts))
        split_ids = self._encode(segments.take(segment_indices).to_pylist())
        expected_ids = self._encode(list(PROBES))
        return [i for ids in split_ids for i in ids] == [
            i for ids in expected_ids for i in ids
        ]


class IdEncoder:
    """Encodes a task's batches to token ids, bulk-encoding plain segments if ranks are present."""

    def __init__(self, vocabulary: Vocabulary):
        self._library = SegmentEncoder(
            vocabulary, keep=lambda ids: array("I", ids).tobytes()
        )
        self._by_ranks = (
            vocabulary.load_ranks() if vocabulary.ranks else self._by_library
        )
        probe = pa.array([" It's", " 12", "\n\nWe're", " café,"])
        if self._by_ranks(probe) != self._by_library(probe):
            raise ValueError(
                "The .tiktoken file beside the tokenizer's has another vocabulary"
            )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        starts, ends = self._library.cuts.segments(texts)
        segments, segment_indices = texts.distinct(starts, ends)
        is_plain = np.asarray(pc.match_substring_regex(segments, PLAIN_SEGMENT), bool)
        encoded = pa.concat_arrays(
            [
                self._by_ranks(segments.filter(is_plain)),
                self._by_library(segments.filter(~is_plain)),
            ]
        )
        encoded_indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        _, offsets, id_buffer = encoded.take(encoded_indices[segment_indices]).buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.span_bounds(starts)] // ID_BYTES
        return np.frombuffer(id_buffer or b"", np.uint32, bounds[-1]), bounds

    def _by_library(self, segments: pa.Array) -> pa.Array:
        return pa.array(self._library.results(segments), pa.large_binary())
