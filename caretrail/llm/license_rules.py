"""Sentence patterns for licence notices, and rules that map sequences of them to licences.

Patterns are matched against normalized sentences: lowercased, with `licence` spelled `license`, and with
each run of non-alphanumeric characters collapsed to a single space.
"""

from typing import NamedTuple

# Sentences with none of these substrings are skipped as non-legal text. Every pattern below requires one of them.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

_VERSION = "(?:either )?(?:version |v ?)?"
_PUBLISHED = f"(?:as published by the free software foundation )?{_VERSION}"
_GPL = "(?:gnu )?(?:general public license|gpl)"
_LESSER_GPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AFFERO_GPL = "(?:gnu )?(?:affero general public license|agpl)"
_ATTRIBUTION = "(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?deriv(?:ative)?s)"

# Phrases before a licence name that distinguish a licence declaration from a mere mention.
_UNDER = (
    "(?:(?<!not )(?:licensed|released|distributed|available|published|provided|modify it) under"
    "|(?<!not )(?:subject to|governed by|covered by)|license identifier|^license)"
    " (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)

SENTENCE_PATTERNS = {
    "all_rights": "all rights reserved",
    "public_domain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "unencumbered": "free and unencumbered software(?= released into the public domain)",
    "under_mit": f"{_UNDER}mit",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "under_isc": f"{_UNDER}isc",
    "as_is": "provided (?:by .{1,80} )?as is (?:without warranty|and .{1,40} warranties)",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorsement": "endorse or promote products derived from this software without specific prior written",
    "under_bsd_2": f"{_UNDER}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "under_bsd_3": f"{_UNDER}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "under_apache_2": f"{_UNDER}apache (?:software )?(?:license )?{_VERSION}2",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "distributed under the license is distributed on an as is basis",
    "apache_see": "see the license for the specific language governing permissions",
    "under_mpl_2": f"{_UNDER}(?:mozilla public license|mpl) {_VERSION}2",
    "under_gpl_2": f"{_UNDER}{_GPL} ?{_PUBLISHED}2",
    "under_gpl_3": f"{_UNDER}{_GPL} ?{_PUBLISHED}3",
    "under_gpl": rf"{_UNDER}{_GPL}(?! ?{_PUBLISHED}[23]\b)",
    "under_lgpl_2_1": f"{_UNDER}{_LESSER_GPL} ?{_PUBLISHED}2 1",
    "under_lgpl_3": f"{_UNDER}{_LESSER_GPL} ?{_PUBLISHED}3",
    "under_agpl_3": f"{_UNDER}{_AFFERO_GPL} ?{_PUBLISHED}3",
    "or_later": "or (?:at your option )?(?:any )?later",
    "gnu_no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "gnu_see": "general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "under_cc0": f"{_UNDER}(?:cc0|creative commons (?:cc0|zero))",
    "under_cc_by": f"{_UNDER}{_ATTRIBUTION}",
    "non_commercial": f"(?<=by |attribution ){_NON_COMMERCIAL}",
    "share_alike": f"(?<=by |attribution |nc |commercial ){_SHARE_ALIKE}",
    "no_derivatives": f"(?<=by |attribution |nc |commercial ){_NO_DERIVATIVES}",
}

# Ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)
# The default under copyright law. Any licence in the same text overrides it.
RESERVED = "reserved"


class LicenseRule(NamedTuple):
    license: str
    category: str
    sentences: str


# Licences use SPDX identifiers. A rule must precede any rule whose sequence is a prefix of its own.
LICENSE_RULES = (
    LicenseRule(
        "CC-BY-NC-SA", "non_commercial", "under_cc_by non_commercial share_alike"
    ),
    LicenseRule(
        "CC-BY-NC-ND", "non_commercial", "under_cc_by non_commercial no_derivatives"
    ),
    LicenseRule("CC-BY-NC", "non_commercial", "under_cc_by non_commercial"),
    LicenseRule("CC-BY-ND", "no_derivatives", "under_cc_by no_derivatives"),
    LicenseRule("CC-BY-SA", "copyleft", "under_cc_by share_alike"),
    LicenseRule("CC-BY", "permissive", "under_cc_by"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "under_agpl_3 or_later"),
    LicenseRule("AGPL-3.0", "copyleft", "under_agpl_3"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "under_gpl_3 or_later"),
    LicenseRule("GPL-3.0", "copyleft", "under_gpl_3"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "under_gpl_2 or_later"),
    LicenseRule("GPL-2.0", "copyleft", "under_gpl_2"),
    LicenseRule("GPL-1.0-or-later", "copyleft", "under_gpl"),
    LicenseRule("LGPL-3.0-or-later", "copyleft", "under_lgpl_3 or_later"),
    LicenseRule("LGPL-3.0", "copyleft", "under_lgpl_3"),
    LicenseRule("LGPL-2.1-or-later", "copyleft", "under_lgpl_2_1 or_later"),
    LicenseRule("LGPL-2.1", "copyleft", "under_lgpl_2_1"),
    LicenseRule("MPL-2.0", "copyleft", "under_mpl_2"),
    LicenseRule("Apache-2.0", "permissive", "under_apache_2"),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is"),
    LicenseRule("BSD-3-Clause", "permissive", "under_bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "under_bsd_2"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("MIT", "permissive", "under_mit"),
    LicenseRule("ISC", "permissive", "isc_grant"),
    LicenseRule("ISC", "permissive", "under_isc"),
    LicenseRule("CC0-1.0", "public_domain", "under_cc0"),
    LicenseRule("Unlicense", "public_domain", "unencumbered public_domain"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", RESERVED, "all_rights"),
)
