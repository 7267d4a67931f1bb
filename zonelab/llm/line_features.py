"""Per-line surface features that do not depend on the vocabulary of any language."""

import string

import numpy as np

from zonelab.llm.batches import WHITE_SPACE, TextBatch, byte_lookup_table, segment_ids

PUNCTUATION = ".,;:'\"()-"
UPPER_CASE = byte_lookup_table(string.ascii_uppercase.encode())
LETTERS = byte_lookup_table(string.ascii_letters.encode() + bytes(range(128, 256)))
SENTENCE_ENDS = byte_lookup_table(b".?")

# Each byte class yields one feature: the fraction of a line's bytes in that class.
BYTE_CLASSES = (
    UPPER_CASE,
    LETTERS,
    byte_lookup_table(string.digits.encode()),
    byte_lookup_table(PUNCTUATION.encode()),
    byte_lookup_table(b"!?"),
    byte_lookup_table(
        bytes(
            ord(char) for char in string.punctuation if char not in PUNCTUATION + "!?"
        )
    ),
)

# Maximum length of a short word, in bytes. In prose, these are mostly function words.
SHORT_WORD_LENGTH = 3

NUM_FEATURES = len(BYTE_CLASSES) + 12


def extract_line_features(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, byte lengths and per-document offsets of all non-blank lines."""
    content = texts.bytes
    word_starts, word_ends = texts.runs(~WHITE_SPACE[content])
    if not len(word_starts):
        return (
            np.zeros((0, NUM_FEATURES)),
            np.zeros(0),
            np.zeros(len(texts) + 1, np.int64),
        )

    # A line spans from the start of its first word to the end of its last.
    breaks = np.concatenate((texts.bounds, np.flatnonzero(content == ord("\n"))))
    word_bounds = np.unique(np.searchsorted(word_starts, breaks))
    starts = word_starts[word_bounds[:-1]]
    ends = word_ends[word_bounds[1:] - 1]
    bounds = texts.span_bounds(starts)
    line_ids = segment_ids(word_bounds)
    word_counts = np.diff(word_bounds)
    word_lengths = word_ends - word_starts
    non_space_counts = np.add.reduceat(word_lengths, word_bounds[:-1])

    # Smoothing constants in the denominators prevent extreme ratios on very short lines.
    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int32) / (non_space_counts + 8)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, word_bounds[:-1], dtype=np.int32) / (
            word_counts + 2
        )

    _, word_codes = texts.distinct(word_starts, word_ends)
    _, line_codes = texts.distinct(starts, ends)
    line_word_keys = line_ids << 32 | word_codes
    _, first_occurrences = np.unique(
        segment_ids(bounds) << 32 | line_codes, return_index=True
    )
    features = [
        *(byte_ratio(byte_class[content]) for byte_class in BYTE_CLASSES),
        byte_ratio(_equals_previous(content) & ~WHITE_SPACE[content]),
        word_ratio(_equals_previous(line_word_keys)),
        word_ratio(_equals_previous(np.sort(line_word_keys))),
        word_ratio(LETTERS[content[word_starts]] & (word_lengths <= SHORT_WORD_LENGTH)),
        word_ratio(~LETTERS[content[word_starts]]),
        word_ratio(~LETTERS[content[word_ends - 1]]),
        word_ratio(UPPER_CASE[content[word_starts]]),
        np.log(word_counts),
        np.log(non_space_counts / word_counts),
        UPPER_CASE[content[starts]],
        SENTENCE_ENDS[content[ends - 1]],
        np.bincount(first_occurrences, minlength=len(starts)) == 0,
    ]
    return np.column_stack(features), (ends - starts).astype(float), bounds


def _equals_previous(values: np.ndarray) -> np.ndarray:
    return np.append(False, values[1:] == values[:-1])
