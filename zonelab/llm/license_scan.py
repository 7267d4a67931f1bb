"""Detect the licenses declared in documents and resolve their effective terms.

One Aho-Corasick automaton matches every SPDX tag and notice phrase in a single pass over a batch's
words, regardless of the number of phrases. Expressions are parsed after a tag or a manifest's
license field, or built from notices joined by "and", "or" or "with". A document is subject to all
the expressions it declares.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from zonelab.llm.batches import (
    WORD_BYTES,
    TextBatch,
    bounds_from_lengths,
    batched_text_udf,
)
from zonelab.llm.columns import sanitize_text, with_struct_fields
from zonelab.llm.license_catalog import (
    FIELD,
    FULL_TEXTS,
    LINKING_EXCEPTIONS,
    ALL_RIGHTS_RESERVED,
    SHORT_GRANTS,
    IGNORED_LABEL,
    TAG,
    LicenseTerms,
    family_of,
    normalize_license_id,
    notice_phrases,
    get_license_terms,
)
from zonelab.llm.license_expressions import PRECEDENCE, SYNTAX, evaluate, to_postfix

FINDINGS_TYPE = """
    n_words long,
    license_mentions array<struct<word: long, phrase: string, label: string>>,
    licenses array<string>,
    license_expression string,
    license_terms string,
    license_allowed boolean,
    license_confidence double"""

# Confidence scores for a license that is tagged, granted in prose, or only mentioned by name.
TAGGED, GRANTED, NAMED = 1.0, 0.9, 0.6

# A notice counts as a grant if one of these words appears in the preceding GRANT_BYTES bytes.
GRANTING = re.compile(r"\b(under|terms|licen[cs]ed?|copyright)\b")
GRANT_BYTES = 48

# Patterns before a notice that negate the license, or that make a later "and" mean OR.
NEGATION_PATTERN = re.compile(
    r"\b(not|never|no longer|formerly|previously) "
    r"((available|covered|distributed|licen[cs]ed|published|released) )?"
    r"(under|by)( the terms of)?( an?| the)?$"
)
MULTI_LICENSE_PATTERN = re.compile(
    r"\b((dual|multi|tri) ?licen[cs]ed?|your choice of)\b"
)

# Words to ignore when inferring the operator between two notices.
FILLER_WORDS = set(
    """a alternatively also any at either international later licence license of only option terms
    the under version your""".split()
)

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_OR_LATER = re.compile(r"or (at your option )?(any )?later")
_ASIDE = re.compile(rb"\([^()]*\)")
_OPEN_ASIDE = re.compile(rb"[\s,]*\([^()]*")
_TAG_COLON = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
_FIELD_END = re.compile(rb"""[ \t.]*(["'\r\n]|\*/|-->|$)""")
_TAG_TOKEN = re.compile(rb"[ \t]*([()]|[0-9a-z](?:[0-9a-z.:-]*[0-9a-z])?\+?)")


class _Mention(NamedTuple):
    """A matched phrase with its starting word index and byte span in the document."""

    word: int
    phrase: str
    label: str
    start: int
    end: int


class _Statement(NamedTuple):
    tokens: list[str]
    confidence: float


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    strictest: LicenseTerms = LicenseTerms.WEAK_COPYLEFT,
    more_phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add license detection columns to each document, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A phrase matches wherever its words appear consecutively, regardless of separators.
    ``more_phrases`` extends the built-in mapping of phrases to labels. The added columns are:

    - ``n_words`` and ``license_mentions``: the word count and every phrase match, including
      overlapping ones, ordered by the zero-based index of the first ``word``;
    - ``licenses``: the sorted declared labels, using the longest phrase where matches overlap.
      "All rights reserved" only counts if no license is declared. Negated licenses, licenses cited
      in another license's full text, and repeated mentions are ignored;
    - ``license_expression`` and ``license_terms``: the combined expression and the least
      restrictive ``LicenseTerms`` that satisfy it. Licenses in a malformed tag are joined with AND;
    - ``license_allowed``: whether those terms are no more restrictive than ``strictest``;
    - ``license_confidence``: 1 for a tag or field, lower for a prose grant, lowest for a bare name.

    Documents are never truncated. One with no license information, including null or empty text,
    gets empty lists, confidence 0 and nulls in the other license columns. Rows are scanned
    independently, including duplicates and rows with nulls in other columns, and empty input gives
    empty output. Existing columns with the same names are overwritten.
    """
    phrases = notice_phrases() | dict(more_phrases or {})
    arrow_type = to_arrow_type(StructType.fromDDL(FINDINGS_TYPE))

    def build_scanner():
        automaton = _build_automaton(phrases)
        return lambda texts: pa.array(_scan(texts, automaton, strictest), arrow_type)

    return with_struct_fields(
        docs, batched_text_udf(build_scanner, FINDINGS_TYPE)(sanitize_text(text_column))
    )


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build an automaton over Latin-1-decoded bytes, space-padding phrases to match whole words."""
    automaton = ahocorasick.Automaton()
    for phrase, label in phrases.items():
        if not (words := _WORD.findall(phrase.encode().lower())):
            raise ValueError(f"The phrase {phrase!r} has no words")
        joined = b" ".join(words)
        automaton.add_word(
            f" {joined.decode('latin-1')} ", (joined.decode(), label, len(words))
        )
    automaton.make_automaton()
    return automaton


def _scan(
    texts: TextBatch, automaton: ahocorasick.Automaton, strictest: LicenseTerms
) -> list[tuple]:
    starts, ends = texts.runs(WORD_BYTES[texts.bytes])
    bounds = texts.span_bounds(starts)

    # Concatenate all words in the batch, with one space before each and one after the last.
    spaces = bounds_from_lengths(ends - starts + 1)
    stream = np.full(spaces[-1] + 1, ord(" "), np.uint8)
    in_word = np.ones(spaces[-1] + 1, bool)
    in_word[spaces] = False
    stream[in_word] = texts.bytes[WORD_BYTES[texts.bytes]]

    def iter_mentions() -> Iterator[tuple[int, _Mention]]:
        for end, (phrase, label, n) in automaton.iter(
            stream.tobytes().lower().decode("latin-1")
        ):
            first = int(spaces.searchsorted(end)) - n
            row = int(bounds.searchsorted(first, "right")) - 1
            if first + n <= bounds[row + 1]:
                span = (
                    starts[first] - texts.bounds[row],
                    ends[first + n - 1] - texts.bounds[row],
                )
                yield row, _Mention(
                    int(first - bounds[row]), phrase, label, *map(int, span)
                )

    findings = [
        (num_words, [], [], None, None, None, 0.0)
        for num_words in np.diff(bounds).tolist()
    ]
    for row, matches in groupby(iter_mentions(), lambda pair: pair[0]):
        content = (
            texts.bytes[texts.bounds[row] : texts.bounds[row + 1]].tobytes().lower()
        )
        mentions = sorted(
            (mention for _, mention in matches), key=lambda m: (m.start, -m.end)
        )
        mention_structs = [mention[:3] for mention in mentions]
        findings[row] = (
            findings[row][0],
            mention_structs,
            *_summarize_licenses(content, mentions, strictest),
        )
    return findings


def _summarize_licenses(
    content: bytes, mentions: Sequence[_Mention], strictest: LicenseTerms
) -> tuple:
    """Return a document's license labels, expression, terms, allowed flag and confidence."""
    statements = _deduplicate_statements(_parse_statements(content, mentions))
    statements = [
        stmt for stmt in statements if stmt.tokens != [ALL_RIGHTS_RESERVED]
    ] or statements
    if not statements:
        return [], None, None, None, 0.0
    parts = dict.fromkeys(tuple(stmt.tokens) for stmt in statements)
    # An unversioned family is redundant if one of its versions is already required.
    redundant = {
        (family_of(p[0]),) for p in parts if len(p) == 1 and family_of(p[0]) != p[0]
    }
    parts = [part for part in parts if part not in redundant]
    tokens = _join_with_and(
        [("(", *p, ")") if "OR" in p and len(parts) > 1 else p for p in parts]
    )
    terms = evaluate(to_postfix(tokens))
    return (
        sorted(set(tokens) - SYNTAX),
        " ".join(tokens).replace("( ", "(").replace(" )", ")"),
        terms.name.lower(),
        terms <= strictest,
        max(stmt.confidence for stmt in statements),
    )


def _parse_statements(content: bytes, mentions: Sequence[_Mention]) -> list[_Statement]:
    """Build well-formed license expressions from a document's leftmost-longest matches."""
    # ``notice`` aliases the last statement's token list for as long as subsequent notices can
    # extend it.
    statements = []
    notice = []
    is_multi_license = False
    position = 0
    field_end = 0
    for mention in _adjust_mention_spans(mentions):
        if mention.start < position:
            continue
        if mention.label == FIELD:
            if mention.start >= field_end:
                tokens, field_end = _tag_tokens(content, mention.end)
                if _FIELD_END.match(content, field_end) and _is_known_expression(
                    tokens
                ):
                    notice, position = [], field_end
                    statements.append(_Statement(tokens, TAGGED))
            continue
        gap = content[position : mention.start]
        position = mention.end
        operator = _infer_operator(gap) if notice else None
        is_same_family = notice and family_of(mention.label) == family_of(notice[-1])
        if is_same_family and _OPEN_ASIDE.fullmatch(gap):
            continue
        if mention.label == TAG:
            notice = []
            tokens, position = _tag_tokens(content, position)
            if to_postfix(tokens):
                statements.append(_Statement(tokens, TAGGED))
            elif labels := [[token] for token in tokens if token not in SYNTAX]:
                statements.append(_Statement(_join_with_and(labels), NAMED))
        elif mention.label == IGNORED_LABEL:
            notice = []
        elif mention.phrase in FULL_TEXTS:
            # A full license text after other statements may just be one of the options they offer.
            notice = []
            statements.append(
                _Statement([mention.label], NAMED if statements else GRANTED)
            )
        elif mention.label in LINKING_EXCEPTIONS:
            if operator == "WITH" and "WITH" not in notice[-2:]:
                notice += [operator, mention.label]
        elif operator in ("AND", "OR") and ALL_RIGHTS_RESERVED not in (
            mention.label,
            notice[-1],
        ):
            notice += ["OR" if is_multi_license else operator, mention.label]
        else:
            notice = [mention.label]
            prefix = _normalize_words(gap[-GRANT_BYTES:])
            is_multi_license = bool(MULTI_LICENSE_PATTERN.search(prefix))
            if not NEGATION_PATTERN.search(prefix):
                statements.append(
                    _Statement(notice, GRANTED if GRANTING.search(prefix) else NAMED)
                )
    return statements


def _adjust_mention_spans(mentions: Sequence[_Mention]) -> Iterator[_Mention]:
    """Extend full license texts to their end markers and trim short grants to their labels.

    A truncated license text keeps its original span, so it does not mask later mentions. A short
    grant is dropped if another phrase starts at its label, since that one may specify the version.
    """
    markers = (
        m for m in mentions if m.phrase in FULL_TEXTS or m.label == IGNORED_LABEL
    )
    ends = {
        start_marker: end_marker.end
        for start_marker, end_marker in pairwise(markers)
        if FULL_TEXTS.get(start_marker.phrase)
        == (start_marker.label, end_marker.phrase)
    }
    starts = {mention.start for mention in mentions}
    for mention in mentions:
        if mention.phrase not in SHORT_GRANTS:
            yield mention._replace(end=ends[mention]) if mention in ends else mention
        elif (start := mention.end - len(SHORT_GRANTS[mention.phrase])) not in starts:
            yield mention._replace(start=start)


def _deduplicate_statements(statements: Sequence[_Statement]) -> list[_Statement]:
    """Drop repeated bare mentions ("see the GPL for details") so they do not override an OR."""
    deduplicated, seen = [], set()
    for stmt in statements:
        if (
            stmt.confidence > NAMED
            or len(stmt.tokens) > 1
            or stmt.tokens[0] not in seen
        ):
            deduplicated.append(stmt)
            seen.update(stmt.tokens, map(family_of, stmt.tokens))
    return deduplicated


def _infer_operator(gap: bytes) -> str | None:
    """Return the operator between two notices if it is the only significant word in the gap."""
    words = _OR_LATER.sub("", _normalize_words(_ASIDE.sub(b" ", gap))).replace(
        "and or", "or"
    )
    significant = [word.upper() for word in words.split() if word not in FILLER_WORDS]
    return (
        significant[0]
        if len(significant) == 1 and significant[0] in PRECEDENCE
        else None
    )


def _normalize_words(content: bytes) -> str:
    return b" ".join(_WORD.findall(content)).decode("latin-1")


def _tag_tokens(content: bytes, position: int) -> tuple[list[str], int]:
    """Return the tokens after a tag and their end offset, stopping at end of line or at prose."""
    if not (colon := _TAG_COLON.match(content, position)):
        return [], position
    tokens, position = [], colon.end()
    while match := _TAG_TOKEN.match(content, position):
        token = match[1].decode()
        token = (
            token.upper()
            if token.upper() in PRECEDENCE
            else normalize_license_id(token)
        )
        is_complete = tokens and (tokens[-1] == ")" or tokens[-1] not in SYNTAX)
        if is_complete and token != ")" and token not in PRECEDENCE:
            break
        tokens.append(token)
        position = match.end()
    return tokens, position


def _is_known_expression(tokens: Sequence[str]) -> bool:
    """Check for a valid expression with a known license, as "license:" also appears in prose."""
    return bool(to_postfix(tokens)) and any(
        get_license_terms(token) != LicenseTerms.UNKNOWN for token in tokens
    )


def _join_with_and(parts: Sequence[Sequence[str]]) -> list[str]:
    return [token for part in parts for token in ("AND", *part)][1:]
