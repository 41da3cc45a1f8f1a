"""Sentence patterns for the licence scanner, and rules that map sentence sequences to licences.

Patterns are regular expressions over normalised sentences: lowercased, with punctuation replaced by single spaces,
"licence" rewritten as "license" and "Version 2.0" as "v2". Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive for reuse.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)
RESERVED = "reserved"


class LicenseRule(NamedTuple):
    """A sequence of consecutive sentence IDs that identifies a licence. IDs ending in ``?`` are optional."""

    license: str
    category: str
    sentences: str


# Prefilter: only sentences containing one of these stems are scanned. Every known sentence contains one.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights",
    "redistribut",
    "permission",
    "warrant",
    "liab",
    "domain",
    "under",
)

_GRANT_VERB_PATTERN = (
    "(?:licensed|released|distributed|published|available|provided|shared)"
)
_LICENSED_UNDER_PATTERN = f"(?:{_GRANT_VERB_PATTERN} under|spdx license identifier|or under)(?: the terms of)?(?: the| an?)?"
_GRANT_PATTERN = f"(?:{_LICENSED_UNDER_PATTERN}|you can redistribute it and or modify it under the terms of the)"
_OR_LATER_PATTERN = r"(?: ?\+| or (?:at your option )?(?:any )?later(?: version)?)"

_GNU_LICENSES = {
    "AGPL": ("affero general public license", "copyleft", ("3",)),
    "LGPL": (
        "(?:lesser|library) general public license",
        "weak_copyleft",
        ("2.1", "2", "3"),
    ),
    "GPL": ("general public license", "copyleft", ("2", "3")),
}
_CREATIVE_COMMONS_TERMS = {
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}
_CREATIVE_COMMONS_CATEGORIES = {
    "-NC-SA": "non_commercial",
    "-NC-ND": "non_commercial",
    "-NC": "non_commercial",
    "-ND": "no_derivatives",
    "-SA": "copyleft",
    "": "permissive",
}


def _build_short_notices() -> list[tuple[str, str, str]]:
    """Return (licence, category, pattern) for notices that grant a licence by name, most specific first."""
    notices = [
        ("MIT", "permissive", "(?:mit|expat)(?: license)?"),
        ("ISC", "permissive", "isc(?: license)?"),
        ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? v?2"),
        (
            "BSD-3-Clause",
            "permissive",
            "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("MPL-2.0", "weak_copyleft", "(?:mozilla public license|mpl) v?2"),
        ("EPL-2.0", "weak_copyleft", "(?:eclipse public license|epl) v?2"),
        ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:zero|cc0))"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    for family, (title, category, versions) in _GNU_LICENSES.items():
        name_pattern = f"(?:gnu )?(?:{title}|{family.lower()})(?: as published by the free software foundation)?"
        for version in versions:
            spdx = f"{family}-{float(version)}"
            pattern = f"{name_pattern}(?: either)? ?v?{version.replace('.', '[.]')}(?: of the license)?"
            notices += [
                (f"{spdx}-or-later", category, pattern + _OR_LATER_PATTERN),
                (f"{spdx}-only", category, pattern),
            ]
        notices.append((family, category, name_pattern))
    for terms, category in _CREATIVE_COMMONS_CATEGORIES.items():
        terms_pattern = "".join(
            f" (?:{term.lower()}|{_CREATIVE_COMMONS_TERMS[term]})"
            for term in terms.split("-")[1:]
        )
        name_pattern = f"(?:cc|creative commons) (?:by|attribution){terms_pattern}"
        notices += [
            (
                f"CC-BY{terms}-{version}.0",
                category,
                f"{name_pattern}(?: license)? v?{version}",
            )
            for version in "234"
        ]
        notices.append((f"CC-BY{terms}", category, name_pattern))
    return notices


_NOTICES = _build_short_notices()

# Maps each sentence ID to its pattern. The wording comes from the public licence texts.
SENTENCE_PATTERNS = {
    "denial": f"(?:not|never|no longer) {_GRANT_VERB_PATTERN} under",
    **{f"grant:{name}": f"{_GRANT_PATTERN} {pattern}" for name, _, pattern in _NOTICES},
    "copyright": "copyright(?: c)? [0-9]{4}",
    "all-rights-reserved": "all rights reserved",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-keep-notice": "the above copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the(?: above)? copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the(?: above)? copyright notice",
    "bsd-no-endorsement": "be used to endorse or promote products derived from this software",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v2",
    "gnu-no-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:dedicated to|released into|placed in(?:to)?) the public domain",
    "as-is": "software is provided(?: [a-z]+){0,8} as is",
    "no-liability": "in no event shall(?: [a-z]+){1,10} be liable",
}

# If several rules match at the same position, the first takes precedence.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-no-endorsement as-is? no-liability?",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary as-is? no-liability?",
    ),
    LicenseRule(
        "MIT", "permissive", "mit-permission mit-keep-notice as-is? no-liability?"
    ),
    LicenseRule("MIT-0", "permissive", "mit-permission as-is no-liability?"),
    LicenseRule("ISC", "permissive", "isc-permission as-is no-liability?"),
    LicenseRule(
        "Apache-2.0", "permissive", "grant:Apache-2.0 apache-compliance apache-copy?"
    ),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl-subject"),
    LicenseRule("Unlicense", "public_domain", "unlicense-release"),
    LicenseRule("Public-Domain", "public_domain", "public-domain"),
    *(LicenseRule(name, category, f"grant:{name}") for name, category, _ in _NOTICES),
    LicenseRule("All-Rights-Reserved", RESERVED, "all-rights-reserved"),
)
