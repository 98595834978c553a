from caretrail.llm.license_rules import LICENSE_RULES, SENTENCE_PATTERNS
from caretrail.llm.licenses import scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

# The notices use real license wording with fictional copyright holders.
MIT = """// Copyright (c) 2020 Made Up
// Permission is hereby granted, free of charge, to any person obtaining
// a copy of this software, subject to the following conditions:
//
// The above copyright notice and this permission notice shall be
// included in all copies or substantial portions of the Software.
"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
BSD_GRANT = """All rights reserved.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of Made Up Inc. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
GPL_NOTICE = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

CASES = [
    (MIT, ["MIT"], "permissive"),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        [ALL_RIGHTS_RESERVED, "BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        [ALL_RIGHTS_RESERVED, "BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER,
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + "A licence fee is due. "
        + BSD_BINARY_CLAUSE
        + BSD_DISCLAIMER,
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    (GPL_NOTICE, ["GPL-2.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Distributed under the GPL.", ["GPL-1.0-or-later"], "copyleft"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public\n * License, v. 2.0. If not",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "menu | home\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\n" * 2,
        ["MIT", "CC-BY-NC"],
        "non_commercial",
    ),
    (
        "Available under Creative Commons Attribution-NonCommercial-ShareAlike",
        ["CC-BY-NC-SA"],
        "non_commercial",
    ),
    ("License: CC-BY-4.0", ["CC-BY"], "permissive"),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (
        "It is not licensed under the MIT License. The Apache License 2.0 is long.",
        [],
        "none",
    ),
    ("Licensed under mitigating terms.", [], "none"),
    (
        generate_text(200_000, 1) + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_licenses_are_identified_by_sentence_sequence(corpus):
    result_df = scan_licenses(
        corpus([(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    )
    assert [row[1:3] for row in sorted(result_df.collect())] == [
        case[1:] for case in CASES
    ]


def test_every_row_reports_known_and_unknown_sentence_ids(corpus):
    rows = scan_licenses(corpus([(None, f"Copyright me.\n\n{MIT}")] * 2)).collect()
    assert [(row.doc_id, row.sentence_ids) for row in rows] == [
        (None, ["unknown", "mit_grant", "mit_notice"])
    ] * 2


def test_rules_use_known_sentences_and_are_not_shadowed_by_earlier_rules():
    for i, rule in enumerate(LICENSE_RULES):
        assert set(rule.sentences.split()) <= SENTENCE_PATTERNS.keys()
        assert not any(
            f"{rule.sentences} ".startswith(f"{earlier_rule.sentences} ")
            for earlier_rule in LICENSE_RULES[:i]
        )
