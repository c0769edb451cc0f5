"""Tests for license detection on realistic notices and near misses. Copyright holders are fictional."""

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_operators,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, collect_sorted
from tillhouse.llm.licenses import scan_licenses

BSD = """/*
 * Copyright (c) 2020 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice. {clause}
 *
 * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
 */"""
ENDORSEMENT_CLAUSE = """3. The name may not be used to endorse or promote products derived from this software without
specific prior written permission."""
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies."""
GPL = """You can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as
published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
version."""

CASES = {
    BSD.format(clause=""): (["BSD-2-Clause"], "permissive"),
    BSD.format(clause=ENDORSEMENT_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD.format(clause="Military use needs our permission."): (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    MIT: (["MIT"], "permissive"),
    "\n\n".join(reversed(MIT.split("#\n"))): ([], None),
    GPL.format(kind="", version="2"): (["GPL-2.0-or-later"], "copyleft"),
    GPL.format(kind="Lesser ", version="2.1"): (["LGPL-2.1-or-later"], "weak_copyleft"),
    "a | b |\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0. Hi.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "SPDX-License-Identifier: AGPL-3.0+": (["AGPL-3.0-or-later"], "copyleft"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Available under the Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licensed under CC BY 4.0. Photos: all rights reserved.": (
        ["CC-BY-4.0", "All-Rights-Reserved"],
        "proprietary",
    ),
    "This is not licensed under the MIT License.": ([], None),
    "Er kommt mit dem Zug. The Apache helicopter needs a license.": ([], None),
}


def test_detects_licenses_from_ordered_sentences(spark):
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(CASES)))
    rows_by_text = {row.text: row for row in scanned_df.collect()}
    assert {
        text: (row.licenses, row.license_terms) for text, row in rows_by_text.items()
    } == CASES
    assert rows_by_text[MIT].license_sentences == ["mit_grant", "mit_notice"]
    assert rows_by_text[
        "This is not licensed under the MIT License."
    ].license_sentences == ["unknown"]


def test_handles_nulls_duplicates_long_texts_and_column_conflicts(spark):
    long_text = generate_text(1, 200_000) + "\nAll rights reserved."
    edge_cases = [(None, None), (1, ""), (2, long_text), (3, MIT), (3, MIT)]
    scanned_df = scan_licenses(
        with_extra_columns(create_documents_df(spark, edge_cases), "licenses")
    )
    expected = [
        (None, []),
        (1, []),
        (2, ["All-Rights-Reserved"]),
        (3, ["MIT"]),
        (3, ["MIT"]),
    ]
    assert collect_sorted(scanned_df, "doc_id", "licenses") == expected
    assert_extra_columns_preserved(scanned_df)


def test_scans_empty_table_without_shuffle_or_python_operators(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "empty"))
    scanned_df = scan_licenses(spark.read.parquet(str(tmp_path / "empty")))
    assert scanned_df.collect() == [] and "Exchange" not in get_physical_plan(
        scanned_df
    )
    assert_no_python_operators(scanned_df)
