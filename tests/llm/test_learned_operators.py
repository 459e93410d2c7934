"""Quality model, personal data and licences: held-out accuracy, checked spans, nearest folders."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from changemart.llm.boosted_trees import boost, boost_table, threshold, threshold_of_table
from changemart.llm.licenses import license_scan
from changemart.llm.personal_data import checked_spans, personal_data, proposals, without_personal_data
from changemart.llm.quality_model import quality_scores


def test_quality_model_tells_prose_from_noise(spark, odd_docs, no_docs):
    chance = random.Random(6)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru") for b in ("t", "st", "ler", "nde", "s")]
    prose = lambda: " ".join(chance.choices(words, k=60)) + "."
    noise = lambda: " | ".join(chance.choices(words, k=40))
    rows = [(i, prose() if i % 3 else noise(), int(i % 3 > 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality_scores(table.drop("quality"), table.drop("text")).join(table.drop("text"), "doc_id").filter("held_out").toPandas()
    assert len(got) > 100 and ((got.score >= 0.5) == (got.quality == 1)).mean() > 0.97
    labels = spark.createDataFrame([(4, 1), (4, 0), (None, 1)], "doc_id long, quality int")
    assert quality_scores(odd_docs, labels).filter("score between 0 and 1").count() == odd_docs.count()
    assert quality_scores(no_docs, labels).count() == 0


def test_boosted_trees_learn_a_rule_of_two_features():
    chance = np.random.default_rng(3)
    x = chance.integers(0, 64, (4000, 5))
    y = ((x[:, 1] > 30) ^ (x[:, 3] > 20)).astype(float)
    model = boost(x[:3000], y[:3000])
    p = model.probability(x[3000:])
    assert ((p > 0.5) == y[3000:]).mean() > 0.97
    least = threshold(p, y[3000:], 0.99)
    assert y[3000:][p >= least].mean() >= 0.99 and threshold(p, np.zeros(1000), 0.5) > 1


def reference_spans(text):
    """The same forms by plain patterns."""
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    for kind, pattern in enumerate(patterns):
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            good = (
                True,
                kind == 1 and all(int(x) <= 255 for x in found[0].split(".")),
                12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                9 <= len(digits) <= 15,
            )
            if good[kind]:
                yield found.start(), kind, found.end()


def test_trees_learn_from_every_row_of_a_table(spark):
    """The rare answer is in two of 30,000 rows, each of which stands for others."""
    rows = [([i % 50, i % 7], 0, 1) for i in range(29_998)] + [([60, 1], 1, 500), ([60, 2], 1, 500)]
    table = spark.createDataFrame(rows, "features array<int>, answer int, weight long").repartition(5).persist()
    x, y = (np.array([r[i] for r in rows for _ in range(r[2])]) for i in range(2))
    model, local = boost_table(table), boost(x, y)
    assert np.allclose(model.probability(x), local.probability(x)) and model.probability(np.array([[60, 1]]))[0] > 0.95
    assert 0.9 < threshold_of_table(model, table, 0.98) <= model.probability(np.array([[60, 1]]))[0]


def test_checked_spans_equal_plain_patterns():
    chance = random.Random(5)
    texts = ["".join(chance.choices("ab@.@_%1.2.55.255.300 -+()é0194", k=60)) for _ in range(8000)]
    assert all(checked_spans(text) == sorted(reference_spans(text)) for text in texts)


def test_personal_data_is_blanked_out(odd_docs, no_docs):
    assert personal_data(odd_docs).count() == odd_docs.count()
    clean = without_personal_data(odd_docs)
    assert clean.columns == odd_docs.columns
    texts = {r.doc_id: r.text for r in clean.filter("doc_id in (0, 4, 10)").collect()}
    assert texts[10] == "mail <EMAIL> or <PHONE>, host 10.0.0.300 or <IP>" and texts[0] is None
    assert texts[4] == odd_docs.filter("doc_id = 4").first().text
    assert without_personal_data(no_docs).count() == 0


def test_personal_data_is_found_in_unchecked_forms(spark):
    """Every name and number is made up for the test."""
    chance = random.Random(8)
    digits = lambda n: "".join(chance.choices("23456789", k=n))
    words = lambda: " ".join("".join(chance.choices("abcdeilmnorst", k=5)) for _ in range(4))
    checked = (lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{words()[:5]}.{digits(2)}@{words()[:5]}.example.com")
    hidden = (
        lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
        lambda: f"{words()[:5]} [at] mail.com", lambda: f"{words()[:4]}.{words()[:5]}(at){words()[:5]}.org",
    )
    harmless = (
        lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}", lambda: digits(15), lambda: f"3.{digits(9)}",
        lambda: f"{words()[:5]} (at) {words()[:5]}", lambda: f"1{digits(1)}.0{digits(1)}.20{digits(2)}",
    )
    rows = [(i, f"{words()} {(checked, hidden, harmless)[i % 3][i // 3 % (2, 4, 5)[i % 3]]()} {words()}") for i in range(900)]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = [sum(bool(got[i]) for i in range(first, 900, 3)) for first in range(3)]
    assert found[0] == 300 and found[1] >= 285 and found[2] <= 6
    whole = [text[s["start"] : s["end"]] for i, text in rows[1::12] for s in got[i]]
    assert whole and all(re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", x) for x in whole)


def test_a_text_of_very_many_numbers_takes_linear_time():
    text = " ".join(f"+1 (555) 12{i % 10}-{i:05}, 555-12{i % 10}-{i:05}" for i in range(100_000))
    began = time.process_time()
    checked = checked_spans(text)
    assert len(checked) == 100_000 and len(list(proposals(text, checked))) >= 90_000
    assert time.process_time() - began < 20


def test_files_inherit_from_the_nearest_folder(spark, no_docs):
    notice = "Copyright the authors.\nLicensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file"
    rows = [
        ("LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("lib/COPYING", "GNU General Public License\nThis work is licensed under the GNU General Public License, version 3."),
        ("main.py", "print(1)"), ("lib/deep/er/x.py", None), ("lib/y.py", notice), ("library/z.py", "the driving licence was lost"),
        (None, "text"), ("main.py", "print(1)"),
    ]
    got = sorted((r.path or "", r.license, r.basis) for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect())
    assert got == sorted([
        ("LICENSE", "MIT", "own"), ("lib/COPYING", "GPL-3.0", "own"), ("main.py", "MIT", "inherited"), ("main.py", "MIT", "inherited"),
        ("lib/deep/er/x.py", "GPL-3.0", "inherited"), ("lib/y.py", "Apache-2.0", "own"), ("library/z.py", "MIT", "inherited"), ("", None, None),
    ], key=lambda x: (x[0], x[1] or "", x[2] or ""))
    assert license_scan(no_docs).count() == 0


def test_reserved_rights_are_not_replaced_by_the_folders_licence(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."), ("a.txt", "Some prose.\nAll rights reserved."), ("b.txt", "Some prose."),
        ("c.txt", "All rights reserved.\nLicensed under the BSD 3-Clause License."),
    ]
    got = {r.path: (r.license, r.basis) for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a.txt"] == ("reserved", "own") and got["b.txt"] == ("MIT", "inherited") and got["c.txt"] == ("BSD-3-Clause", "own")


def test_wrapped_notices_tell_versions_apart(spark):
    header = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version. */
int main() {{ return 0; }}"""
    title = "                    GNU GENERAL PUBLIC LICENSE\n                       Version {}\n\n Everyone is permitted to copy this document.\n"
    rows = [
        ("two/a.c", header.format(2)), ("two/b.c", header.format(3)), ("two/COPYING", title.format("2, June 1991")), ("two/c.c", "int c;"),
        ("three/COPYING", title.format("3, 29 June 2007") + "word " * 300), ("three/c.c", "int c;"),
        ("three/d.py", "# Licensed under the GNU General Public\n# License, version 2.\n"), ("three/e.py", "# All rights\n# reserved.\n" + "x = 1\n" * 90),
    ]
    got = {r.path: r.license for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "two/a.c": "GPL-2.0", "two/b.c": "GPL-3.0", "two/COPYING": "GPL-2.0", "two/c.c": "GPL-2.0",
        "three/COPYING": "GPL-3.0", "three/c.c": "GPL-3.0", "three/d.py": "GPL-2.0", "three/e.py": "reserved",
    }


def test_names_identifiers_and_unknown_licences_of_a_source_tree(spark):
    """All files are made up for the test."""
    rows = [
        ("t/LICENSE", "MIT LICENSE\r\n\r\nKeep  this  notice."), ("t/a.py", "x = 1"),
        ("t/b.py", "# SPDX-License-Identifier: (Apache-2.0 OR GPL-3.0-only)\nx = 1"), ("t/c.py", "# SPDX-License-Identifier: Garden-1.1\n"),
        ("t/vendor/p/COPYING", "Garden Terms 1.1\nAsk first."), ("t/vendor/p/d.js", "f()"),
        ("t/vendor/q/license", ""), ("t/vendor/q/e.js", "f()"), ("t/vendor/license_check.py", "x = 2"), ("t/vendor/f.js", None),
        ("u/LICENSE.txt", "GNU General Public License, version 3\n\nOr, if you like,\nlicensed under the Mozilla Public License 2.0."),
    ]
    got = {r.path: (r.license, r.basis, r.named) for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "t/LICENSE": ("MIT", "own", ["MIT"]), "t/a.py": ("MIT", "inherited", []),
        "t/b.py": ("Apache-2.0", "own", ["Apache-2.0", "GPL-3.0"]), "t/c.py": ("other", "own", ["other"]),
        "t/vendor/p/COPYING": ("other", "own", ["other"]), "t/vendor/p/d.js": ("other", "inherited", []),
        "t/vendor/q/license": ("MIT", "inherited", []), "t/vendor/q/e.js": ("MIT", "inherited", []),
        "t/vendor/license_check.py": ("MIT", "inherited", []), "t/vendor/f.js": ("MIT", "inherited", []),
        "u/LICENSE.txt": ("GPL-3.0", "own", ["GPL-3.0", "MPL-2.0"]),
    }
