"""Tests for license template matching, using synthetic documents."""

import math
import random

import pyarrow as pa
import pytest

from backpay.errors import SettingsError
from backpay.llm import license_scan
from backpay.llm.license_scan import (
    ROWS_PER_BAND,
    LicenseScanner,
    required_bands,
    scan_licenses,
)
from backpay.llm.license_templates import COMMON_LICENSES, Template
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows


def best_containment(words: list[str], template: list[str]) -> float:
    shingle_size = min(5, len(template))
    template_shingles, doc_shingles = (
        list(zip(*(text[offset:] for offset in range(shingle_size))))
        for text in (template, words)
    )
    window_size = len(template_shingles) * 100 // 80
    overlaps = (
        len(
            set(template_shingles).intersection(
                doc_shingles[start : start + window_size]
            )
        )
        for start in range(len(doc_shingles))
    )
    return max(overlaps, default=0) / len(set(template_shingles))


def test_each_template_matches_only_its_own_license():
    scanner = LicenseScanner(COMMON_LICENSES, 5, 80, 1e-6)
    texts = [
        f"{'x ' * (i % 17)}{t.text.upper()} The end"
        for i, t in enumerate(COMMON_LICENSES)
    ]
    licenses, matches = scanner.scan(pa.array(texts))
    assert licenses == [[template.license] for template in COMMON_LICENSES]
    assert {containment for (_, containment, _, _), in matches} == {1}


def test_containment_of_edited_templates_matches_brute_force():
    rng = random.Random(0)
    templates = [
        [f"t{size}{word}" for word in random_words(rng, size)]
        for size in (2, 5, 9, 20, 33, 70, 200)
    ]
    scanner = LicenseScanner(
        [Template(str(n), " ".join(t)) for n, t in enumerate(templates)], 5, 80, 1e-6
    )
    texts = [
        random_words(rng, rng.randrange(80))
        + apply_random_edits(rng, words, rng.randrange(2 + len(words) // 10))
        + random_words(rng, 2)
        for words in templates * 40
    ]
    _, matches = scanner.scan(pa.array(map(" ".join, texts)))
    for words, doc_matches in zip(texts, matches):
        containments = {
            str(i): best_containment(words, template)
            for i, template in enumerate(templates)
        }
        assert {match[0]: match[1] for match in doc_matches} == {
            name: score for name, score in containments.items() if score >= 0.8
        }
    assert 50 < sum(map(bool, matches)) < len(texts) - 20


@pytest.mark.parametrize("similarity", [0.15, 0.5])
def test_required_bands_is_minimal_for_miss_rate(similarity):
    band_miss_prob = 1 - similarity**ROWS_PER_BAND
    n_bands = required_bands(similarity, 1e-6)
    assert (
        math.pow(band_miss_prob, n_bands)
        <= 1e-6
        < math.pow(band_miss_prob, n_bands - 1)
    )


def test_handles_edge_case_rows_and_reports_byte_spans(spark):
    notice = "Released under the MIT License"
    two_license_text = f"Été. {notice}! " + "word " * 600_000 + "All rights reserved"
    texts = [
        (1, None),
        (2, ""),
        (3, "All rights"),
        (4, "reserved"),
        (5, two_license_text),
        (None, notice),
        (None, notice),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts).coalesce(1), "matches", "c1")
    )
    n_bytes = len(two_license_text.encode())
    assert [
        (row.doc_id, list(map(tuple, row.matches)))
        for row in scanned_df.drop("text").collect()
    ] == [
        *((doc_id, []) for doc_id in range(1, 5)),
        (
            5,
            [
                ("MIT", 1, 7, 37),
                ("LicenseRef-All-Rights-Reserved", 1, n_bytes - 19, n_bytes),
            ],
        ),
        *[(None, [("MIT", 1, 0, 30)])] * 2,
    ]


def test_handles_ties_empty_inputs_and_invalid_settings(spark):
    docs = documents(spark, ["free for all"])
    templates = [
        Template("void", "..."),
        Template("first", "Free for all"),
        Template("second", "free for all"),
    ]
    assert rows(scan_licenses(docs, templates), "licenses") == [(["first"],)]
    assert rows(scan_licenses(docs, []), "licenses") == [([],)]
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(SettingsError):
        scan_licenses(docs, miss_rate=0)


def test_distinguishes_similar_license_versions():
    header = """This library is free software; you can redistribute it and/or modify it under the terms of
    the GNU Lesser General Public License as published by the Free Software Foundation; either version {}
    of the License, or (at your option) any later version."""
    expected = {
        header.format("2.1"): ["LGPL-2.1-or-later"],
        header.format("2"): [],
        "licensed under the GNU General Public License, version 1": [],
        "licensed under the GNU General Public License, version 2.5": [],
        "Licensed under the GNU General Public License v3.0": ["GPL-3.0"],
        "Released under the GPLv2 or later.": ["GPL-2.0-or-later"],
        "Licensed under the Apache License, Version 1.1": [],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: MIT-0": [],
        "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
    }
    licenses, _ = LicenseScanner(COMMON_LICENSES, 5, 80, 1e-6).scan(
        pa.array(list(expected))
    )
    assert dict(zip(expected, licenses)) == expected


def test_multi_pass_scan_matches_single_pass(spark, monkeypatch):
    texts = [
        None,
        *(
            f"{a.text} and {b.text}"
            for a, b in zip(COMMON_LICENSES[:14], COMMON_LICENSES[::-29])
        ),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "found", "more", "licenses"
    )
    single_pass_df = scan_licenses(docs)
    monkeypatch.setattr(license_scan, "TEMPLATE_BYTES_PER_PASS", 9_000)
    multi_pass_df = scan_licenses(docs)
    assert multi_pass_df.columns == single_pass_df.columns
    assert (
        multi_pass_df.orderBy("doc_id").collect()
        == single_pass_df.orderBy("doc_id").collect()
    )
