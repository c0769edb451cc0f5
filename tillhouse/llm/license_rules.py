"""License detection rules: sentence patterns from public licenses and notices, and the sequences that form a license.

Sentence patterns apply to normalized text: lowercase letters and digits separated by single spaces, so
"Apache-2.0" becomes "apache 2 0".
"""

from typing import NamedTuple

# License categories, from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, PROPRIETARY = (
    LICENSE_CATEGORIES
)

# Every known license sentence contains one of these keywords; other sentences are skipped as ordinary prose.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "warrant",
    "distribut",
    "released",
    "available",
    "published",
    "domain",
    "advertising",
    "misrepresented",
)


class LicenseRule(NamedTuple):
    """A license and the ordered IDs of its ``sentences``. A trailing ``?`` marks a sentence as optional."""

    name: str
    terms: str
    sentences: str


_GRANT = (
    r"(?<!not |never |no longer )\b(?:(?:licensed|released|distributed|available|published) under"
    r"|it under the terms|subject to the terms|governed by|spdx license identifier)\b.{0,160}?"
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_GPL = r"(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)"
_AGPL = r"(?:affero general public license|agpl)"
_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv(?:ative)?s)"
_SA = r" (?:sa|share ?alike)"

# GNU licenses by version; a notice may extend them to any later version.
_GNU_LICENSES = (
    ("AGPL-3.0", COPYLEFT, f"{_AGPL}{_VERSION}3"),
    ("GPL-2.0", COPYLEFT, f"{_GPL}{_VERSION}2"),
    ("GPL-3.0", COPYLEFT, f"{_GPL}{_VERSION}3"),
    ("LGPL-2.1", WEAK_COPYLEFT, f"{_LGPL}{_VERSION}2 1"),
    ("LGPL-3.0", WEAK_COPYLEFT, f"{_LGPL}{_VERSION}3"),
)
_CC_LICENSES = (
    ("CC-BY", PERMISSIVE, _BY),
    ("CC-BY-NC", RESTRICTED, _BY + _NC),
    ("CC-BY-NC-ND", RESTRICTED, _BY + _NC + _ND),
    ("CC-BY-NC-SA", RESTRICTED, _BY + _NC + _SA),
    ("CC-BY-ND", RESTRICTED, _BY + _ND),
    ("CC-BY-SA", COPYLEFT, _BY + _SA),
)
_CC_VERSIONS = {
    "-3.0": f"{_VERSION}3 0",
    "-4.0": f"{_VERSION}4 0",
    "": rf"(?!(?:{_NC}|{_ND}|{_SA}|{_VERSION}[34] 0)\b)",
}

# Licenses granted by name in a single sentence, as (name, category, name pattern).
_NAMED_LICENSES = (
    ("Apache-2.0", PERMISSIVE, f"apache(?: software)?{_VERSION}2"),
    ("BSD-2-Clause", PERMISSIVE, "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", PERMISSIVE, "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSL-1.0", PERMISSIVE, f"(?:boost software|bsl){_VERSION}1 0"),
    ("CC0-1.0", PUBLIC_DOMAIN, "(?:cc0|creative commons zero)"),
    ("EPL-2.0", WEAK_COPYLEFT, f"(?:eclipse public|epl){_VERSION}2"),
    ("ISC", PERMISSIVE, "isc"),
    ("MIT", PERMISSIVE, "(?:mit license|(?<=under |the |or |identifier )mit)"),
    ("MPL-2.0", WEAK_COPYLEFT, f"(?:mozilla public|mpl){_VERSION}2"),
    ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    ("Zlib", PERMISSIVE, "zlib"),
    *_GNU_LICENSES,
    ("GPL", COPYLEFT, rf"{_GPL}(?!(?: gpl)?{_VERSION}[23])"),
    *[
        (name + version, category, name_pattern + version_pattern)
        for name, category, name_pattern in _CC_LICENSES
        for version, version_pattern in _CC_VERSIONS.items()
    ],
)

# Maps each known sentence ID to a pattern that uniquely identifies the sentence.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?[0-9]{4}",
    "all_rights_reserved": "all rights reserved",
    "public_domain": r"(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "or_later": r"(?<=[0-9] |license )or (?:at your option )?(?:any )?later",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "mit_warranty": "the software is provided as is without warranty of any kind",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_warranty": "the software is provided as is and .{1,80} disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "to endorse or promote products derived from this software without specific prior",
    "bsd_warranty": "this software is provided by .{1,120} as is and any express(?:ed)? or implied warranties",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "unlicense_free": "this is free and unencumbered software",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute this software",
    **{
        f"under_{name}": rf"{_GRANT}\b{name_pattern}\b"
        for name, _, name_pattern in _NAMED_LICENSES
    },
}

# Rules consume sentences in priority order, so a longer license must precede any license it contains.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_endorsement bsd_warranty?",
    ),
    LicenseRule(
        "BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_warranty"
    ),
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_notice mit_warranty?"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_grant mit_warranty"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant isc_warranty"),
    LicenseRule("Zlib", PERMISSIVE, "zlib_grant zlib_origin zlib_altered"),
    LicenseRule(
        "Unlicense", PUBLIC_DOMAIN, "unlicense_free public_domain unlicense_grant?"
    ),
    *[
        LicenseRule(f"{name}-or-later", category, f"under_{name} or_later")
        for name, category, _ in _GNU_LICENSES
    ],
    *[
        LicenseRule(name, category, f"under_{name}")
        for name, category, _ in _NAMED_LICENSES
    ],
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "public_domain"),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "all_rights_reserved"),
)

# An "all rights reserved" copyright line is treated as part of the license that immediately follows it.
COPYRIGHT_HEADER = "copyright all_rights_reserved"
