"""Detect and redact secrets using only Spark SQL functions, in one pass and without a shuffle.

Three regex rules detect known secret formats. Any other long token is flagged if it is much more
likely under a Markov model of random strings than under one of ordinary identifiers.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.llm.columns import let, sanitize_text
from zonelab.llm.markov import MarkovPair

# Sort order for spans with the same start offset. The last kind comes from the Markov models.
RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

# Matches an assignment to a credential-like name; group 2 captures the secret.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_RUN = "[0-9a-f]{24,}"
LONG_TOKEN = "[A-Za-z0-9+/_-]{16,}={0,2}"

# Minimum log-likelihood ratio, in nats, to flag a token as random: total and per character.
MIN_RATIO, MIN_RATIO_PER_CHARACTER = 12.0, 0.3


def find_secrets(
    docs: DataFrame,
    model: MarkovPair,
    text_column: str = "text",
    min_ratio: float = MIN_RATIO,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of (``start``, ``end``, ``kind``) structs, sorted by start and kind.

    Offsets are zero-based, in code points, and end-exclusive. Spans of one kind are the leftmost
    non-overlapping matches; spans of different kinds may overlap. A ``random`` span is omitted if a
    rule matched exactly the same secret. An ``assign`` span covers only the value or, if
    ``with_names`` is set, the full match from the name to the end of the value.

    Texts are scanned in full regardless of length, and null or empty text has no spans. Each row is
    scanned independently, including duplicates and rows with nulls in other columns. Empty input
    produces empty output. An existing ``secrets`` column is overwritten.
    """
    spans = let(
        sanitize_text(text_column),
        lambda text: _secret_spans(text, model, min_ratio, with_names),
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    model: MarkovPair,
    text_column: str = "text",
    min_ratio: float = MIN_RATIO,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace the ``find_secrets`` spans with ``marker``, merging overlapping or adjacent spans.

    All rows are retained. Other columns, null texts and texts without secrets are unchanged.
    """

    def redact(text: Column) -> Column:
        return let(
            _secret_spans(text, model, min_ratio),
            lambda spans: F.when(
                F.size(spans) > 0,
                F.array_join(_split_around_spans(text, spans), marker),
            ),
        )

    redacted_text = let(sanitize_text(text_column), redact)
    return docs.withColumn(text_column, F.coalesce(redacted_text, F.col(text_column)))


def _secret_spans(
    text: Column, model: MarkovPair, min_ratio: float, with_names: bool = False
) -> Column:
    def find_assignments(full_match: bool) -> Column:
        return _places(
            text,
            ASSIGNMENT,
            2,
            lambda value: F.length(value) >= MIN_ASSIGNED_LENGTH,
            full_match,
        )

    def include_names(rule_spans: Column) -> Column:
        # Rescan only the few texts that contain an assignment.
        extended_spans = F.array(
            find_assignments(full_match=True), rule_spans[1], rule_spans[2]
        )
        return F.when(F.size(rule_spans[0]) > 0, extended_spans).otherwise(rule_spans)

    def looks_random(token: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_ratio), MIN_RATIO_PER_CHARACTER * F.length(token)
        )
        return model.log_likelihood_ratio(F.rtrim(token, F.lit("="))) >= threshold

    def add_random_spans(rule_spans: Column) -> Column:
        random_spans = F.array_except(
            _places(text, LONG_TOKEN, keep=looks_random), F.flatten(rule_spans)
        )
        return F.concat(
            include_names(rule_spans) if with_names else rule_spans,
            F.array(random_spans),
        )

    def unpack_spans(packed_spans: Column, kind_index: Column) -> Column:
        return F.transform(
            packed_spans,
            lambda packed: F.struct(
                F.shiftright(packed, 32).alias("start"),
                kind_index.alias("kind"),
                packed.bitwiseAND(2**32 - 1).alias("length"),
            ),
        )

    rule_spans = F.array(
        find_assignments(full_match=False),
        _places(text, ACCESS_KEY),
        _places(text, HEX_RUN),
    )
    sorted_spans = F.sort_array(
        F.flatten(F.transform(let(rule_spans, add_random_spans), unpack_spans))
    )
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            (span["start"] + span["length"]).alias("end"),
            F.lit(list(KINDS))[span["kind"]].alias("kind"),
        ),
    )


def _places(
    text: Column,
    pattern: str,
    group: int = 0,
    keep: Callable[[Column], Column] = lambda value: F.lit(True),
    full_match: bool = False,
) -> Column:
    """Return the spans of a capture group, each packed as ``start * 2**32 + length``.

    The group must end the pattern. With ``full_match``, spans cover the entire match, but the
    ``keep`` predicate still applies to the group. Spark returns matches and the gaps between them
    but not their offsets, so offsets are derived from the lengths.
    """

    def pack_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        length = F.length(match if full_match else value)
        return F.when(keep(value), F.shiftleft(end - length, 32) + length)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, let(strides, _cumulative_sums), pack_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast("array<long>")
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _cumulative_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array.

    Appending to an array copies it, so the input is processed in chunks of size sqrt(n).
    """

    def prefix_sums(initial: Column, items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_chunks(chunks: Column) -> Column:
        zero = F.lit(0).cast("long")
        sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(zero, sums), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                offsets,
                chunks,
                lambda offset, chunk: F.slice(
                    prefix_sums(offset, chunk), 2, chunk_size
                ),
            )
        )

    chunk_size = F.ceil(F.sqrt(F.size(values))).cast("int")
    starts = F.sequence(F.lit(1), F.size(values), chunk_size)
    return let(
        F.transform(starts, lambda start: F.slice(values, start, chunk_size)),
        accumulate_chunks,
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the given spans.

    Slicing uses fixed-width UTF-32 to avoid scanning from the start for each offset.
    """
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)
    starts = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    gaps = F.filter(
        F.zip_with(
            starts,
            ends,
            lambda a, b: F.struct(a.alias("begin"), (b - a).alias("length")),
        ),
        lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans)),
    )

    def extract_gap(encoded: Column, gap: Column) -> Column:
        start = (4 * gap["begin"] + 1).cast("int")
        length = (4 * gap["length"]).cast("int")
        return F.decode(
            F.concat(byte_order_mark, encoded.substr(start, length)), "UTF-32"
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(gaps, lambda gap: extract_gap(encoded, gap)),
    )
