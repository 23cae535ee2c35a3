"""License rules on short texts made up for the test, and base phrases against a plain search."""

from __future__ import annotations

import random
import re

from ebbtide.llm import license_rules


def labels(spark, texts: list[str]) -> list[str]:
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r["labels"] for r in license_rules.scan_licenses(df).orderBy("n").collect()]


def test_the_longer_and_weightier_detection_stands(spark):
    found = labels(spark, [
        "Licensed under the Apache License, Version 2.0.", "released under the\n * MIT Licence", "mit license-free",
        "GNU Lesser General Public License v2.1 or later", "GNU General Public License, version 3",
        "CC BY-NC 4.0 applies", "SPDX-License-Identifier: BSD-3-Clause",
        "see https://creativecommons.org/licenses/by-sa/4.0/ and the Apache License, Version 1.1",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of", "a license to kill", "GPLv2",
        "This file is subject to the terms of the Mozilla Public License 2.0, as MPL says; the ISC license is not used",
    ])
    assert found == ["apache-2.0", "mit", "mit", "gpl,lgpl-2.1", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0", "bsd-3-clause",
                     "apache-1.1,cc-by-sa", "mit", "", "gpl-2.0", "isc,mpl-2.0"]


def test_every_rule_finds_its_own_keyword(spark):
    # A rule whose keyword is missing from what it matches would never be tried.
    for table in (license_rules.NAMES, license_rules.PASSAGES, license_rules.ADDRESSES):
        for _, keyword, pattern in license_rules.entries(table):
            assert re.search(rf"(?<![a-z0-9]){keyword}(?![a-z0-9])", pattern.replace("licen[cs]e", "license")), pattern
    assert len(license_rules.all_rules()) > 300


def test_base_phrases_equal_a_plain_search(spark):
    draw = random.Random(2)
    parts = ["cc", "CC", "by", "BY", "all", "All", "rights", "reserved", "general", "public", "License", "é", "x1", "İ"]
    rows = [(i, "".join(draw.choice(parts) + draw.choice([" ", "-", ".\n", "_", ""]) for _ in range(draw.randrange(80))))
            for i in range(400)]
    rows += [(900, None), (901, ""), (902, " - "), (903, "cc by"), (903, "cc by"), (None, "all rights reserved " * 4000),
             (904, "a " * 5000 + "General (Public) License")]
    df = spark.createDataFrame([(*r, 5, "clash") for r in rows], "doc_id int, text string, number int, score string")
    expected = []
    for key, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        starts, names = [], set()
        for phrase, label in license_rules.BASE_PHRASES.items():
            size = len(phrase.split())
            here = [i for i in range(len(words)) if words[i : i + size] == phrase.split()]
            starts += here
            names |= {label} if here else set()
        expected.append((key, 5, len(words), len(starts), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(names))))
    found = license_rules.scan_licenses(df).collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:7]) for r in found)
    assert all(set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found)
    assert license_rules.scan_licenses(df.limit(0)).count() == 0
