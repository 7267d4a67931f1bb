"""Group the spelling variants in a corpus under their much more frequent canonical forms."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import TextBatch, byte_lookup_table, batched_text_udf
from zonelab.llm.columns import sanitize_text
from zonelab.llm.near_words import MAX_CELL_WORDS, find_one_edit_pairs
from zonelab.runtime import materialize, materialize_with_metrics

MIN_LENGTH, MIN_COUNT, DOMINANCE = 6, 5, 5

ASCII_LETTERS = byte_lookup_table(string.ascii_letters.encode())

# In UTF-8, this lead byte plus one continuation byte encodes exactly U+00C0 to U+00FF.
LATIN_LEAD_BYTE = 0xC3


def word_occurrences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` per occurrence of a word of at least ``min_length`` letters.

    A word is a maximal run of ASCII letters and code points from U+00C0 to U+00FF. Only A to Z are
    lowercased. Texts are never truncated, and null or empty texts produce no words. Duplicate rows
    and rows with a null id are processed like any other, and other columns are ignored.
    """

    def extract_words(texts: TextBatch) -> pa.Array:
        is_lead_byte = texts.bytes == LATIN_LEAD_BYTE
        starts, ends = texts.runs(
            ASCII_LETTERS[texts.bytes] | is_lead_byte | np.roll(is_lead_byte, 1)
        )
        lead_bytes_before = np.flatnonzero(is_lead_byte).searchsorted((starts, ends))
        long_enough = (
            ends - starts - (lead_bytes_before[1] - lead_bytes_before[0]) >= min_length
        )
        starts = starts[long_enough]
        ends = ends[long_enough]
        words = pc.ascii_lower(texts.spans(starts, ends)).cast(pa.string())
        return pa.ListArray.from_arrays(texts.span_bounds(starts), words)

    word_array = batched_text_udf(lambda: extract_words, "array<string>")(
        sanitize_text(text_column)
    )
    # With a plain explode, Spark would run the UDF twice per text, once to filter out empty arrays.
    exploded = docs.select(
        F.col(id_column).alias("doc_id"), F.explode_outer(word_array).alias("word")
    )
    return exploded.where("word IS NOT NULL")


def group_spellings(
    occurrences: DataFrame,
    word_column: str = "word",
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE,
    cell_words: int = MAX_CELL_WORDS,
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    ``n`` is the word's frequency, and ``n_near`` is the number of included words at edit distance
    one (one code point inserted, deleted or substituted). ``form`` is the most frequent of these
    neighbours, with ties broken by code-point order, provided it is at least ``dominance`` times
    as frequent as the word, and ``form_n`` is its frequency. Otherwise both are null. ``root`` is
    the word reached by following ``form`` transitively.

    Counts are partially aggregated before the shuffle, so frequent words cause no skew. Words may
    be of any length and script. Null and empty words are dropped, other columns are ignored, and
    empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants: give a dominance above 1"
        )
    vocabulary = materialize(
        occurrences.select(sanitize_text(word_column).alias("word"))
        .where(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    neighbours = (
        find_one_edit_pairs(vocabulary, cell_words)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-near_n AS lack, near)) AS best"),
        )
    )
    is_variant = -F.col("best.lack") >= dominance * F.col("n")
    words = materialize(
        vocabulary.join(neighbours.hint("merge"), "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.near")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_variant, -F.col("best.lack")).alias("form_n"),
        )
    )
    return words.join(_roots(words).hint("merge"), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form.

    Each iteration replaces a word's root with the root of its form. The join key is the form, which
    has few variants, rather than the root, which may be heavily skewed. Frequencies grow
    geometrically along a chain of forms, so the iteration count is logarithmic in the highest one.
    """
    variants = words.where("form IS NOT NULL").selectExpr(
        "word", "form", "form AS root"
    )
    while True:
        parent_roots = variants.selectExpr("word AS form", "root AS higher")
        variants, metrics = materialize_with_metrics(
            variants.join(parent_roots.hint("merge"), "form", "left").selectExpr(
                "word",
                "form",
                "coalesce(higher, root) AS root",
                "higher != root AS moved",
            ),
            moved="count_if(moved)",
        )
        if not metrics["moved"]:
            return variants.select("word", "root")
