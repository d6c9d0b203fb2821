"""Tests for license notice detection. The text surrounding the notices is synthetic."""

import random
import re

from playtide.llm import license_scan, queries
from playtide.llm.license_scan import ROWS_PER_BAND, min_bands_required, scan_licenses
from playtide.llm.license_templates import TEMPLATES
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    generate_prose,
    read_document_rows,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_each_template_matches_only_its_own_license_at_correct_offsets(spark):
    rng, rows, expected = random.Random(3), [], []
    for doc_id, (name, notice) in enumerate(TEMPLATES * 2):
        offset = rng.randrange(300)
        rewrapped = notice.upper().replace(" ", rng.choice([" ", "\n * "]))
        rows.append(
            (
                doc_id,
                f"{generate_prose(rng, offset)}{rewrapped}\n{generate_prose(rng, doc_id % 3 * 50)}",
            )
        )
        expected.append(
            (doc_id, name, 1.0, offset, offset + len(re.findall(r"\w+", notice)))
        )
    assert sorted(scan_licenses(make_documents_df(spark, rows)).collect()) == expected


def test_distinguishes_related_licenses_and_omits_unknown_versions(spark):
    gnu_header = (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "{} Public License as published by the Free Software Foundation; either version {} of the License, "
        "or (at your option) any later version."
    )
    gpl_notice = "Licensed under the GNU General Public License, version {}."
    mpl_notice = "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}."
    filler = generate_prose(random.Random(2), 300)
    expected = {
        gpl_notice.format(1): "GPL-1.0-only",
        gpl_notice.format("2.0"): "GPL-2.0-only",
        gpl_notice.format("3 or later"): "GPL-3.0-or-later",
        gpl_notice.format("2.5"): "GPL",
        gpl_notice.format(4): "GPL",
        gnu_header.format("General", 7): "GPL",
        gnu_header.format("Lesser General", 2): "LGPL",
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n{filler}"
        + gnu_header.format("Library General", 2): "LGPL-2.0-or-later",
        f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n{filler}": "LGPL-3.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License version 2 as published by the Free Software Foundation.": "GPL-2.0-only",
        mpl_notice.format("1.1"): "MPL-1.1",
        mpl_notice.format("3.0"): "MPL",
        "// SPDX-License-Identifier: MIT\nint main": "MIT",
        "SPDX-License-Identifier: GPL-2.0+": "GPL-2.0",
    }
    matches_df = scan_licenses(
        make_documents_df(spark, list(enumerate(expected)))
    ).select("doc_id", "license")
    assert sorted(matches_df.collect()) == list(enumerate(expected.values()))


def test_reports_all_licenses_tied_for_best_match(spark):
    templates = [
        ("one", "the very same notice"),
        ("other", "The very same notice."),
        ("less", "same notice"),
    ]
    matches_df = scan_licenses(
        make_documents_df(spark, [(1, "the very same notice")]), templates
    )
    assert sorted(row.license for row in matches_df.collect()) == ["one", "other"]


def test_query_matches_brute_force(spark, tiny_data, tmp_path):
    rng = random.Random(5)
    rows = read_document_rows(tiny_data)
    for doc_id in range(10_000, 10_300):
        notices = (
            replace_random_words(rng, notice, rng.randrange(3))
            for _, notice in rng.sample(TEMPLATES, 3)
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    generate_prose(rng, rng.randrange(30)) + notice
                    for notice in notices
                ),
            )
        )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = brute_force.detect_licenses(rows, TEMPLATES)
    assert sorted(queries.license_matches(spark, str(tmp_path)).collect()) == expected
    assert sum(containment < 1 for _, _, containment, *_ in expected) > 10


def test_modified_notices_match_iff_containment_meets_threshold(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(7)
    notice = [f"term{i}" for i in range(54)]
    shingles = set(brute_force.sliding_windows(tuple(notice), 5))
    rows = []
    expected = {}
    for doc_id in range(120):
        modified = list(notice)
        for _ in range(doc_id % 4):
            pos = rng.randrange(len(modified))
            modified[pos : pos + rng.randint(0, 1)] = ["other"]
        rows.append((doc_id, f"{generate_prose(rng, doc_id * 3)}{' '.join(modified)}"))
        containment = len(
            shingles & set(brute_force.sliding_windows(tuple(modified), 5))
        ) / len(shingles)
        if containment >= 0.8:
            expected[doc_id] = containment
    matches_df = scan_licenses(
        make_documents_df(spark, rows), [("own", " ".join(notice)), ("wordless", "...")]
    )
    assert dict(matches_df.select("doc_id", "containment").collect()) == expected
    assert 0.8 in expected.values() and len(expected) < 110


def test_handles_edge_case_rows_and_long_text_with_multiple_licenses(spark, odd_rows):
    long_text = (
        generate_prose(random.Random(1), 40_000)
        + "All rights reserved. " * 50
        + "CC0 1.0 Universal"
    )
    rows = [
        *odd_rows,
        *[(9000, long_text)] * 2,
        (None, "All rights reserved."),
        (9001, "all rights"),
    ]
    assert sorted(scan_licenses(make_documents_df(spark, rows)).collect()) == [
        (9000, "CC0-1.0", 1.0, 40_150, 40_154),
        (9000, "LicenseRef-All-Rights-Reserved", 1.0, 40_000, 40_003),
    ]


def test_query_finds_all_notices_without_python_udfs(spark, small_data, plan_of):
    rows = queries.read_table(spark, small_data).select("doc_id", "text").collect()
    expected = {
        (doc_id, name)
        for doc_id, text in rows
        for notice, name in NOTICES.items()
        if notice in text
    }
    matches_df = queries.license_matches(spark, small_data)
    assert len(expected) > 20
    assert {
        (row.doc_id, row.license)
        for row in matches_df.where("containment = 1").collect()
    } == expected
    assert not re.search("Python|Arrow|Pandas", plan_of(matches_df))


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = min_bands_required(0.2, 1e-6)
    assert (
        (1 - 0.2**ROWS_PER_BAND) ** n_bands
        <= 1e-6
        < (1 - 0.2**ROWS_PER_BAND) ** (n_bands - 1)
    )


def test_empty_input_or_template_list_returns_no_rows(no_docs, odd_docs):
    assert (
        scan_licenses(no_docs).collect() == scan_licenses(odd_docs, []).collect() == []
    )
