"""Test the phrase automaton against a naive search, and expressions against their source trees."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, get_physical_plan, prose
from zonelab.llm import queries
from zonelab.llm.license_catalog import LicenseTerms, notice_phrases
from zonelab.llm.license_expressions import evaluate, to_postfix
from zonelab.llm.license_scan import scan_licenses

BASE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Each entry is (tokens, precedence of the outermost operator, license terms).
LEAF_EXPRESSIONS = [
    (["cc0-1.0"], 3, LicenseTerms.PUBLIC_DOMAIN),
    (["mit"], 3, LicenseTerms.PERMISSIVE),
    (["gpl-2.0+", "WITH", "classpath-exception-2.0"], 3, LicenseTerms.WEAK_COPYLEFT),
    (["gpl-3.0-or-later", "WITH", "own-exception"], 3, LicenseTerms.COPYLEFT),
    (["cc-by-nc-4.0", "WITH", "llvm-exception"], 3, LicenseTerms.NON_COMMERCIAL),
    (["licenseref-own"], 3, LicenseTerms.UNKNOWN),
]

# Synthetic notices as (text, expected expression, expected license terms).
NOTICES = [
    ("Released under the MIT License.", "mit", "permissive"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0", "non_commercial"),
    ("the GNU General Public Licence, version 3", "gpl-3.0", "copyleft"),
    ("GNU Lesser General Public License v2.1", "lgpl-2.1", "weak_copyleft"),
    ("Creative Commons Attribution-ShareAlike 3.0", "cc-by-sa-3.0", "copyleft"),
    ("All rights reserved.", "all-rights-reserved", "proprietary"),
    ("All rights reserved. Use is under the BSD license.", "bsd", "permissive"),
    ("GPLv3 or, at your option, the MIT license", "gpl-3.0 OR mit", "permissive"),
    ("GPLv3 or later, and the MIT license", "gpl-3.0 AND mit", "copyleft"),
    ("GPLv3 or later. The MIT license", "gpl-3.0 AND mit", "copyleft"),
    ("GPLv3, but ask us or read the MIT license", "gpl-3.0 AND mit", "copyleft"),
    (
        "GPLv2 with the Classpath Exception",
        "gpl-2.0 WITH classpath-exception-2.0",
        "weak_copyleft",
    ),
    ("a Classpath exception alone", None, None),
    ("/* SPDX-License-Identifier: MIT OR GPL-2.0+ */", "mit OR gpl-2.0+", "permissive"),
    ("é SPDX-License-Identifier: ISC\nand more", "isc", "permissive"),
    (
        "SPDX-License-Identifier: LicenseRef-Own applies here",
        "licenseref-own",
        "unknown",
    ),
    (
        "SPDX-License-Identifier: (MIT OR GPL-3.0-only",
        "mit AND gpl-3.0-only",
        "copyleft",
    ),
    ("SPDX-License-Identifier:\nSomething else", None, None),
    ("An SPDX license identifier is a short name.", None, None),
    (
        "SPDX-License-Identifier: Zlib OR (ISC AND EPL-2.0). CC BY-ND. CC BY-ND.",
        "(zlib OR (isc AND epl-2.0)) AND cc-by-nd",
        "no_derivatives",
    ),
    ("This is not licensed under the MIT License or the GNU GPL.", None, None),
    ("No longer under GPLv2. Now released under the ISC license.", "isc", "permissive"),
    ("You may not copy it except under the GNU GPL.", "gpl", "copyleft"),
    (
        "Dual-licensed under the MIT License and the GNU GPL.",
        "mit OR gpl",
        "permissive",
    ),
    (
        "Under the MIT license or GPLv2. See the GNU GPL.",
        "mit OR gpl-2.0",
        "permissive",
    ),
    (
        "MIT license or GNU GPL. Icons are under the GNU GPL.",
        "(mit OR gpl) AND gpl",
        "copyleft",
    ),
    (
        "GPLv3 (see COPYING and NOTICE) or the MIT license",
        "gpl-3.0 OR mit",
        "permissive",
    ),
    (
        "GPLv3 (COPYING or gnu.org/licenses/gpl-3.0) or MIT license",
        "gpl-3.0 OR mit",
        "permissive",
    ),
    (
        "See https://creativecommons.org/licenses/by-nc/4.0/",
        "cc-by-nc-4.0",
        "non_commercial",
    ),
    (
        "SPDX-License-Identifier: 0BSD AND Python-2.0",
        "0bsd AND python-2.0",
        "permissive",
    ),
    ("Written for Python 2.0", None, None),
    ("Submit licenses to the Apache helicopter, cc Byron", None, None),
    ("Name: kettle\nLicense: MIT\nVersion: 2", "mit", "permissive"),
    (
        '{"license": "(GPL-3.0-only OR MIT)", "main": "a.js"}',
        "(gpl-3.0-only OR mit)",
        "permissive",
    ),
    ("license = 'ISC AND LicenseRef-Own'", "isc AND licenseref-own", "unknown"),
    ("License-Expression: PSF-2.0 AND 0BSD", "python-2.0 AND 0bsd", "permissive"),
    ("License: GPL-2+ or Artistic", "gpl-2.0+ OR artistic", "weak_copyleft"),
    ("/* Licence: LGPLv2.1 and Expat */", "lgpl-2.1 AND mit", "weak_copyleft"),
    ("License: MIT-0 OR CC0-1.0", "mit-0 OR cc0-1.0", "public_domain"),
    ("License: MIT License or GPLv2", "mit OR gpl-2.0", "permissive"),
    ("License: BSD-3", "bsd-3-clause", "permissive"),
    ("Driving license: required", None, None),
    ("License: mit dem Kauf erworben", None, None),
    ("Licensed under MIT.", "mit", "permissive"),
    ("An MIT-licensed tool", "mit", "permissive"),
    ("Released under the GPL or the MIT license", "gpl OR mit", "permissive"),
    ("Released under the GPL, version 2", "gpl-2.0", "copyleft"),
    ("It is not released under the GPL.", None, None),
    (
        "Previously distributed under the GNU GPL, now under the ISC license",
        "isc",
        "permissive",
    ),
    (
        "under the terms of the GNU Library General Public License as published by the Free "
        "Software Foundation; either version 2 of the License, or (at your option) any later "
        "version. Under the GNU Library General Public License, you may link to it.",
        "lgpl-2.0",
        "weak_copyleft",
    ),
]

# A synthetic, abridged version of a full license text that references another license.
LGPL_TITLE = (
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999\n\n Copyright (C)"
)
GPL_REFERENCE = (
    "You may opt to apply the terms of the ordinary GNU General Public License."
)
LGPL_TEXT = f"{LGPL_TITLE}\n{GPL_REFERENCE}\nEND OF TERMS AND CONDITIONS\n"


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_phrase_matches(words: list[str], phrases: dict[str, str]) -> list[tuple]:
    spans = (
        (start, start + n) for start in range(len(words)) for n in range(12, 0, -1)
    )
    ngrams = (
        (start, " ".join(words[start:end])) for start, end in spans if end <= len(words)
    )
    return [
        (start, phrase, phrases[phrase])
        for start, phrase in ngrams
        if phrase in phrases
    ]


def joined(left: tuple, operator: str, right: tuple) -> tuple:
    precedence = {"OR": 1, "AND": 2}[operator]
    lhs, rhs = (
        arg[0] if arg[1] >= precedence else ["(", *arg[0], ")"] for arg in (left, right)
    )
    return (
        [*lhs, operator, *rhs],
        precedence,
        (min if operator == "OR" else max)(left[2], right[2]),
    )


EXPRESSION_TREES = st.recursive(
    st.sampled_from(LEAF_EXPRESSIONS),
    lambda t: st.builds(joined, t, st.sampled_from(["AND", "OR"]), t),
)


@given(EXPRESSION_TREES)
@settings(deadline=None)
def test_evaluated_terms_match_expression_tree(tree):
    tokens, _, terms = tree
    assert evaluate(to_postfix(tokens)) == terms


@given(
    st.lists(
        st.sampled_from(["x", "x", "x", "(", ")", "AND", "OR", "WITH"]), max_size=9
    )
)
@settings(max_examples=2000, deadline=None)
def test_parser_accepts_valid_and_rejects_invalid_expressions(tokens):
    text = " ".join(tokens).replace("x WITH x", "e").replace("x", "e")
    n_reductions = 1
    while n_reductions:
        text, n_reductions = re.subn(r"\( e \)|e (AND|OR) e", "e", text)
    assert (to_postfix(tokens) is not None) == (text == "e")


def test_automaton_finds_all_phrase_occurrences(frame):
    rng = random.Random(3)
    parts = (
        "cc CC by BY nc sa 4 0 mit MIT license License apache version 2 gnu é".split()
    )
    parts += ["general public", "ſ", "İ", "licenſe", " "]
    separators = [" ", " ", " ", "-", ".\n", "_", "\x00", ""]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice(separators)
            for _ in range(rng.randrange(120))
        )
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, "the mit", "license", "cc", "", "by", "cc by " * 5000]
    phrases = {
        " ".join(split_words(phrase)): label
        for phrase, label in notice_phrases().items()
    }
    actual = sorted(
        scan_licenses(frame(DOCS_SCHEMA, enumerate(texts)).coalesce(1)).collect()
    )
    assert [row.n_words for row in actual] == [len(split_words(text)) for text in texts]
    assert [r.license_mentions for r in actual] == [
        find_phrase_matches(split_words(t), phrases) for t in texts
    ]


def test_extracts_expression_and_terms_from_notices_and_tags(frame):
    docs = frame(DOCS_SCHEMA, enumerate(text for text, _, _ in NOTICES))
    actual = sorted(scan_licenses(docs, strictest=LicenseTerms.PERMISSIVE).collect())
    assert [
        (row.text, row.license_expression, row.license_terms) for row in actual
    ] == NOTICES
    allowed = [
        terms and terms in ("public_domain", "permissive") for _, _, terms in NOTICES
    ]
    assert [row.license_allowed for row in actual] == allowed


def test_ignores_only_references_inside_full_license_text(frame):
    cases = [
        (LGPL_TEXT, "lgpl-2.1"),
        (f"{LGPL_TEXT} The tools are under the GNU GPL.", "lgpl-2.1 AND gpl"),
        (f"{LGPL_TEXT} Images: CC BY-NC. {LGPL_TEXT}", "lgpl-2.1 AND cc-by-nc"),
        (f"{LGPL_TITLE} Images: CC BY-NC. {LGPL_TEXT}", "lgpl-2.1 AND cc-by-nc"),
        (f"{LGPL_TITLE} {GPL_REFERENCE}", "lgpl-2.1 AND gpl"),
        (f"License: MIT OR LGPL-2.1\n{LGPL_TEXT}", "mit OR lgpl-2.1"),
    ]
    actual = sorted(
        scan_licenses(
            frame(DOCS_SCHEMA, enumerate(text for text, _ in cases))
        ).collect()
    )
    assert [(row.text, row.license_expression) for row in actual] == cases


def test_repeated_field_names_are_scanned_in_one_pass(frame):
    texts = ["license:" * 100_000, "license:a or " * 50_000]
    actual = scan_licenses(frame(DOCS_SCHEMA, enumerate(texts))).collect()
    assert [row.licenses for row in actual] == [[], []]


def test_random_tags_and_notices_yield_valid_expressions(frame):
    rng = random.Random(4)
    parts = [
        "SPDX-License-Identifier:",
        "MIT",
        "MIT License",
        "GPLv2",
        "Classpath exception",
        "\n",
    ]
    parts += ["(", ")", "AND", "or", "with", "all rights reserved", "é"]
    parts += [
        "License:",
        "licensed under",
        "GPL",
        LGPL_TITLE,
        "End of terms and conditions",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    for row in scan_licenses(frame(DOCS_SCHEMA, enumerate(texts))).dropna().collect():
        postfix = to_postfix(re.findall(r"[()]|[^() ]+", row.license_expression))
        assert evaluate(postfix).name.lower() == row.license_terms


def test_confidence_ranks_spdx_tag_above_grant_above_mention(frame):
    texts = [
        "SPDX-License-Identifier: MIT",
        "under the MIT license",
        "an MIT license",
        "MIT",
    ]
    actual = sorted(scan_licenses(frame(DOCS_SCHEMA, enumerate(texts))).collect())
    assert [row.license_confidence for row in actual] == [1, 0.9, 0.6, 0]


def test_custom_phrases_extend_catalog(frame):
    docs = frame(
        DOCS_SCHEMA, [(1, "Tous droits RÉSERVÉS"), (2, "Tous droits réservés")]
    )
    result_df = scan_licenses(
        docs, more_phrases={"Tous droits réservés": "all-rights-reserved"}
    )
    assert [row.license_terms for row in sorted(result_df.collect())] == [
        None,
        "proprietary",
    ]


def test_handles_long_texts_deep_nesting_duplicates_and_column_collisions(frame):
    nested = f"SPDX-License-Identifier: {'(' * 50_000}MIT{')' * 50_000}"
    rows = [(None, nested), *[(7, f"{prose(1, 400_000)} under the Apache License")] * 2]
    docs = frame(DOCS_SCHEMA, rows).selectExpr("*", "1 AS LICENSES", "2 AS _spare")
    actual = scan_licenses(docs).select("licenses", "_spare").collect()
    assert actual == [(["mit"], 2), (["apache"], 2), (["apache"], 2)]
    assert scan_licenses(frame(DOCS_SCHEMA, [])).collect() == []
    (null_text_row,) = scan_licenses(frame(DOCS_SCHEMA, [(1, None)])).collect()
    assert null_text_row == (1, None, 0, [], [], None, None, None, 0)


def test_sample_corpus_is_scanned_once_without_shuffle(spark, sample_dir):
    result_df = queries.license_report(spark, sample_dir)
    assert re.findall("ArrowEvalPython|Exchange", get_physical_plan(result_df)) == [
        "ArrowEvalPython"
    ]
    docs = sorted(queries.read_table(spark, sample_dir, "documents").collect())
    for doc, row in zip(docs, sorted(result_df.collect()), strict=True):
        words = split_words(doc.text)
        matches = (
            find_phrase_matches(words, BASE_LABELS)
            if {"license", "cc"} & set(words)
            else []
        )
        starts = [match[0] for match in matches]
        labels = {match[2] for match in matches}
        bounds = min(starts, default=None), max(starts, default=None)
        assert row[:6] == (
            doc.doc_id,
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(","))
        assert (row.score > 0.5) == bool(row.labels)
