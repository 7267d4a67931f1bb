"""Catalog of known licenses: their identifiers, terms and matching phrases.

A license's label is its lowercase SPDX identifier, or its family name if the notice does not
specify a version.
"""

import re
from enum import IntEnum
from itertools import product


class LicenseTerms(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    NON_COMMERCIAL = 4
    NO_DERIVATIVES = 5
    UNKNOWN = 6
    PROPRIETARY = 7


# The SPDX tag that precedes a license expression.
TAG = "spdx"
TAG_PHRASE = "spdx license identifier"

# Package manifest fields that hold a license expression.
FIELD = "field"
FIELD_PHRASES = ["licence", "license", "license expression"]

ALL_RIGHTS_RESERVED = "all-rights-reserved"

# License family -> (terms, published versions, names used in notices).
LICENSE_FAMILIES = {
    "0bsd": (LicenseTerms.PUBLIC_DOMAIN, [], ["bsd zero clause", "zero clause bsd"]),
    "agpl": (
        LicenseTerms.COPYLEFT,
        ["3.0"],
        ["gnu affero general public license", "gnu agpl"],
    ),
    "apache": (
        LicenseTerms.PERMISSIVE,
        ["1.1", "2.0"],
        ["apache license", "apache software license"],
    ),
    "artistic": (LicenseTerms.WEAK_COPYLEFT, ["1.0", "2.0"], ["perl artistic license"]),
    "bsd": (
        LicenseTerms.PERMISSIVE,
        [],
        ["bsd license", "redistribution and use in source and binary"],
    ),
    "bsd-2-clause": (
        LicenseTerms.PERMISSIVE,
        [],
        ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    ),
    "bsd-3-clause": (
        LicenseTerms.PERMISSIVE,
        [],
        ["bsd 3 clause", "3 clause bsd", "new bsd license"],
    ),
    "bsl": (LicenseTerms.PERMISSIVE, ["1.0"], ["boost software license"]),
    "busl": (LicenseTerms.NON_COMMERCIAL, ["1.1"], ["business source license"]),
    "cc0": (
        LicenseTerms.PUBLIC_DOMAIN,
        ["1.0"],
        ["cc0 license", "under cc0", "creative commons zero"],
    ),
    "cddl": (
        LicenseTerms.WEAK_COPYLEFT,
        ["1.0", "1.1"],
        ["common development and distribution license"],
    ),
    "epl": (LicenseTerms.WEAK_COPYLEFT, ["1.0", "2.0"], ["eclipse public license"]),
    "eupl": (LicenseTerms.COPYLEFT, ["1.1", "1.2"], ["european union public license"]),
    "gfdl": (LicenseTerms.COPYLEFT, ["1.2", "1.3"], ["gnu free documentation license"]),
    "gpl": (
        LicenseTerms.COPYLEFT,
        ["1.0", "2.0", "3.0"],
        ["gnu general public license", "gnu gpl"],
    ),
    "isc": (LicenseTerms.PERMISSIVE, [], ["isc license"]),
    "lgpl": (
        LicenseTerms.WEAK_COPYLEFT,
        ["2.0", "2.1", "3.0"],
        [
            "gnu lesser general public license",
            "gnu library general public license",
            "gnu lgpl",
        ],
    ),
    "mit": (
        LicenseTerms.PERMISSIVE,
        [],
        ["mit license", "permission is hereby granted free of charge"],
    ),
    "mit-0": (LicenseTerms.PUBLIC_DOMAIN, [], ["mit no attribution"]),
    "mpl": (LicenseTerms.WEAK_COPYLEFT, ["1.1", "2.0"], ["mozilla public license"]),
    "odbl": (LicenseTerms.COPYLEFT, ["1.0"], ["open database license"]),
    "odc-by": (
        LicenseTerms.PERMISSIVE,
        ["1.0"],
        ["open data commons attribution license"],
    ),
    "ofl": (LicenseTerms.WEAK_COPYLEFT, ["1.1"], ["sil open font license"]),
    "public-domain": (
        LicenseTerms.PUBLIC_DOMAIN,
        [],
        ["released into the public domain"],
    ),
    "python": (LicenseTerms.PERMISSIVE, [], ["python software foundation license"]),
    "sspl": (LicenseTerms.COPYLEFT, ["1.0"], ["server side public license"]),
    "unlicense": (
        LicenseTerms.PUBLIC_DOMAIN,
        [],
        ["the unlicense", "free and unencumbered software"],
    ),
    "zlib": (LicenseTerms.PERMISSIVE, [], ["zlib license"]),
    ALL_RIGHTS_RESERVED: (LicenseTerms.PROPRIETARY, [], ["all rights reserved"]),
}

# Creative Commons license -> (terms, spellings of its conditions other than attribution).
CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
CC_LICENSES = {
    "cc-by": (LicenseTerms.PERMISSIVE, [""]),
    "cc-by-sa": (LicenseTerms.COPYLEFT, ["sharealike", "share alike"]),
    "cc-by-nc": (LicenseTerms.NON_COMMERCIAL, ["noncommercial", "non commercial"]),
    "cc-by-nc-sa": (LicenseTerms.NON_COMMERCIAL, ["noncommercial sharealike"]),
    "cc-by-nd": (
        LicenseTerms.NO_DERIVATIVES,
        ["noderivatives", "noderivs", "no derivatives"],
    ),
    "cc-by-nc-nd": (
        LicenseTerms.NO_DERIVATIVES,
        [
            "noncommercial noderivatives",
            "noncommercial noderivs",
            "non commercial no derivatives",
        ],
    ),
}
LICENSE_FAMILIES |= {
    label: (
        terms,
        CC_VERSIONS,
        [
            label,
            *(f"creative commons attribution {condition}" for condition in conditions),
        ],
    )
    for label, (terms, conditions) in CC_LICENSES.items()
}

# Unversioned URLs that notices use to link to each family's license text.
LICENSE_URLS = {
    "apache": "apache.org/licenses/license",
    "cc0": "creativecommons.org/publicdomain/zero",
    "mit": "opensource.org/licenses/mit",
    "mpl": "mozilla.org/mpl",
    **{label: f"gnu.org/licenses/{label}" for label in ("agpl", "gpl", "lgpl")},
    **{
        label: f"creativecommons.org/licenses/{label.removeprefix('cc-')}"
        for label in CC_LICENSES
    },
}

# Additional phrases that identify a family, mostly taken from its license text.
LICENSE_TEXT_PHRASES = {
    "artistic": ["artistic license preamble"],
    "isc": ["and/or distribute this software for any purpose with or without fee"],
    "zlib": ["altered source versions must be plainly marked as such"],
}

# Alternative family identifiers used in package manifests.
ALIASES = {
    "bsd-2": "bsd-2-clause",
    "bsd-3": "bsd-3-clause",
    "expat": "mit",
    "psf": "python",
}

# Grant phrases that use a bare family label, which is too ambiguous to match on its own.
SHORT_GRANTS = {
    f"{verb} under {article}{family}": family
    for verb, article, family in product(
        ("distributed", "licenced", "licensed", "released"),
        ("", "the "),
        ("agpl", "apache", "bsd", "gpl", "isc", "lgpl", "mit", "mpl"),
    )
}

# Full license texts that cite other licenses: start marker -> (label, end marker).
GNU_END_MARKER = "end of terms and conditions"
GFDL_END_MARKER = "to permit their use in free software"
FULL_TEXTS = {
    "gnu affero general public license version 3 19 november 2007 copyright": (
        "agpl-3.0",
        GNU_END_MARKER,
    ),
    "gnu free documentation license version 1 2 november 2002 copyright": (
        "gfdl-1.2",
        GFDL_END_MARKER,
    ),
    "gnu free documentation license version 1 3 3 november 2008 copyright": (
        "gfdl-1.3",
        GFDL_END_MARKER,
    ),
    "gnu general public license version 2 june 1991 copyright": (
        "gpl-2.0",
        GNU_END_MARKER,
    ),
    "gnu general public license version 3 29 june 2007 copyright": (
        "gpl-3.0",
        GNU_END_MARKER,
    ),
    "gnu library general public license version 2 june 1991 copyright": (
        "lgpl-2.0",
        GNU_END_MARKER,
    ),
    "gnu lesser general public license version 2 1 february 1999 copyright": (
        "lgpl-2.1",
        GNU_END_MARKER,
    ),
    "gnu lesser general public license version 3 29 june 2007 copyright": (
        "lgpl-3.0",
        "to choose that version for the library",
    ),
    "mozilla public license version 2 0 1 definitions": (
        "mpl-2.0",
        "exhibit a source code form license notice",
    ),
    "history of the software python was created": (
        "python",
        "accessing or otherwise using python",
    ),
}

# Phrases that declare no license: the end markers, and the advice that follows the GPL's terms.
IGNORED_LABEL = "silent"
IGNORED_PHRASES = [
    *(end_marker for _, end_marker in FULL_TEXTS.values()),
    "gnu lesser general public license instead of this license",
    "gnu library general public license instead of this license",
]

# Exceptions that allow linking against copyleft code, mapped to the names used in notices.
LINKING_EXCEPTIONS = {
    "classpath-exception-2.0": "classpath exception",
    "gcc-exception-3.1": "gcc runtime library exception",
    "linux-syscall-note": "linux syscall note",
    "llvm-exception": "llvm exceptions",
}

_VERSION = re.compile(r"(-\d+\.\d+)?(-only|-or-later|\+)?$")
_LOOSE_IDENTIFIER = re.compile(r"(.+?)(?:(?:-v?|v)(\d+)(\.\d+)?)?(-only|-or-later|\+)?")


def family_of(label: str) -> str:
    """Return the label without its version suffix."""
    return _VERSION.sub("", label)


def get_license_terms(label: str) -> LicenseTerms:
    """Return a license's terms, regardless of version."""
    family = LICENSE_FAMILIES.get(family_of(label))
    return family[0] if family else LicenseTerms.UNKNOWN


def normalize_license_id(identifier: str) -> str:
    """Map an informal ID such as ``gplv2+`` or ``expat`` to its label. Leave others unchanged."""
    if identifier in ALIASES or family_of(identifier) in LICENSE_FAMILIES:
        return ALIASES.get(identifier, identifier)
    name, major, minor, suffix = _LOOSE_IDENTIFIER.fullmatch(identifier).groups("")
    family = ALIASES.get(name, name)
    version = major and f"-{major}{minor or '.0'}"
    return family + version + suffix if family in LICENSE_FAMILIES else identifier


def notice_phrases() -> dict[str, str]:
    """Map every known phrase to its label, including versioned and unversioned family names."""
    phrases = {TAG_PHRASE: TAG, **SHORT_GRANTS}
    phrases |= dict.fromkeys(FIELD_PHRASES, FIELD) | dict.fromkeys(
        IGNORED_PHRASES, IGNORED_LABEL
    )
    phrases |= {start_marker: label for start_marker, (label, _) in FULL_TEXTS.items()}
    phrases |= {f"{family} licensed": family for family in SHORT_GRANTS.values()}
    for label, name in LINKING_EXCEPTIONS.items():
        phrases |= {label: label, name: label}
    for family, (_, versions, names) in LICENSE_FAMILIES.items():
        names = [*names, *(name.replace(" license", " licence") for name in names)]
        names += [LICENSE_URLS[family]] if family in LICENSE_URLS else []
        phrases |= dict.fromkeys(
            [*names, *LICENSE_TEXT_PHRASES.get(family, [])], family
        )
        separators = [" version ", " v", " v ", "v"]
        if family.endswith("gpl"):
            publisher = " as published by the free software foundation"
            separators += [f"{publisher} version ", f"{publisher} either version "]
        for version in versions:
            version_forms = (version, version.removesuffix(".0"))
            suffixes = [
                f"{separator}{form}"
                for separator in separators
                for form in version_forms
            ]
            suffixes.append(f" {version}")
            variants = (
                name + suffix for name in (family, *names) for suffix in suffixes
            )
            phrases |= dict.fromkeys(variants, f"{family}-{version}")
    return phrases
