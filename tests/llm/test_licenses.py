import re

from prodrome.llm import queries
from prodrome.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)

# The copyright holders in these notices are fictional.
BSD = """ * Copyright (c) 2020 Example Holder. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
{} * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation.
"""
NO_ENDORSEMENT = """ * 3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission."""
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
MPL = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU
# General Public License as published by the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version."""

CASES = {
    BSD.format(""): (["All-Rights-Reserved", "BSD-2-Clause"], "permissive"),
    BSD.format("")
    + NO_ENDORSEMENT: (["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
    BSD.format(" * Redistribution on Tuesdays is forbidden.\n"): (
        ["All-Rights-Reserved"],
        "reserved",
    ),
    MIT_PERMISSION + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_PERMISSION: ([], "unknown"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: LGPL-2.1-only": (["LGPL-2.1-only"], "weak_copyleft"),
    MPL: (["MPL-2.0"], "weak_copyleft"),
    "RELEASED UNDER THE MIT LICENCE!! Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Available under the Apache License 2.0 or under GPLv3+.": (
        ["Apache-2.0", "GPL-3.0-or-later"],
        "copyleft",
    ),
    "Shared under Creative Commons Attribution-NonCommercial-ShareAlike 3.0": (
        ["CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    "Licensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under terms of our own.": ([], "unknown"),
    "The MIT License is short. I lost my driving licence under the mitten.": (
        [],
        "none",
    ),
}


def test_detects_licenses_from_ordered_sentences(spark):
    rows_by_id = {
        row.doc_id: row
        for row in scan_licenses(
            make_corpus_df(spark, list(enumerate(CASES)))
        ).collect()
    }
    assert {
        text: (rows_by_id[i].licenses, rows_by_id[i].category)
        for i, text in enumerate(CASES)
    } == CASES
    assert rows_by_id[2].sentence_ids[2:] == [
        "bsd-permission",
        "bsd-source",
        "unknown",
        "bsd-binary",
    ]


def test_handles_edge_case_rows_and_long_texts(spark):
    long_rows = [
        (1, f"{generate_text(1, 100_000)} released under the MIT License"),
        (2, "All rights reserved. " * 20_000),
    ]
    actual = scan_licenses(
        make_corpus_df(spark, make_edge_case_rows() + long_rows)
    ).collect()
    assert {row.doc_id: row.licenses for row in actual if row.licenses} == {
        1: ["MIT"],
        2: ["All-Rights-Reserved"],
    }
    assert [row[1:] for row in actual if not row.licenses] == [([], "none", [])] * len(
        make_edge_case_rows()
    )


def test_handles_empty_corpus(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []


def test_query_detects_sample_licenses_without_shuffles_or_python_udfs(
    spark, medium_data
):
    license_by_phrase = {
        "under the gnu general public license, version 3": "GPL-3.0-only",
        "all rights reserved": "All-Rights-Reserved",
        "under cc by-nc 4.0": "CC-BY-NC-4.0",
        "under the mit license": "MIT",
        "under the apache license, version 2.0": "Apache-2.0",
    }
    result_df = queries.license_notices(spark, medium_data)
    rows = read_sample_rows(medium_data)
    expected = {
        i: {
            name for phrase, name in license_by_phrase.items() if phrase in text.lower()
        }
        for i, text in rows
    }
    assert {row.doc_id: set(row.licenses) for row in result_df.collect()} == expected
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
