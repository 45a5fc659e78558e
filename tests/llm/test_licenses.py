"""Licence notices against plain comparison of words, and expressions worked out by hand."""

from __future__ import annotations

import re

import pytest

from grantlens.llm.licenses import BASE_NOTICES, NOTICES, read_expression, run_licenses, with_licenses


@pytest.mark.parametrize(
    ("text", "restriction", "labels"),
    [
        ("MIT", 0.3, ["mit"]),
        ("MIT OR GPL-2.0-only AND LGPL-2.1+", 0.3, ["mit", "gpl-2.0-only", "lgpl-2.1+"]),
        ("(MIT OR GPL-2.0-only) and LGPL-2.1+", 0.5, ["mit", "gpl-2.0-only", "lgpl-2.1+"]),
        ("GPL-3.0-only WITH GCC-exception-3.1 AND CC0-1.0", 0.7 * 2 / 3, ["gpl-3.0-only", "cc0-1.0"]),
        ("((Apache-2.0))", 0.3, ["apache-2.0"]),
        ("Own-Terms-1.0", 0.6, ["own-terms-1.0"]),
        ("MIT OR", 0.3, ["mit"]),
        ("MIT AND (", 0.3, ["mit"]),
        ("MIT) AND GPL-2.0", 0.3, ["mit"]),
        ("(MIT AND AGPL-3.0", 0.7, ["mit", "agpl-3.0"]),
        ("MIT this file is ours", 0.3, ["mit"]),
        ("MIT.", 0.3, ["mit"]),
        ("MIT\nOR GPL-2.0", 0.3, ["mit"]),
    ],
)
def test_expressions(text, restriction, labels):
    assert read_expression(text.encode()) == (pytest.approx(restriction), labels)


@pytest.mark.parametrize("text", ["", "OR MIT", ")", "(((", "\nMIT", "***"])
def test_no_expression(text):
    assert read_expression(text.encode()) is None


def plain_notices(text: str) -> list[tuple]:
    """(label, first word, start, end, base) by comparing words at every place."""
    spans = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), text[a:b]) for a, b in spans]
    found = []
    for phrases, base in ((BASE_NOTICES, True), (NOTICES, False)):
        for phrase, label in phrases.items():
            n = len(phrase.split())
            found += [
                (label, i, spans[i][0], spans[i + n - 1][1], base)
                for i in range(len(words) - n + 1) if words[i : i + n] == phrase.split()
            ]
    return sorted(found)


def test_notices_equal_plain_comparison(spark):
    texts = [
        None, "", " \n", "é All Rights—Reserved. ALL rights reserved", "cc by cc by-sa", "CC-BY CC by", "xcc by", "cc byé",
        "GNU Lesser General Public License; General\nPublic\tLicense", "😀 Permission is hereby granted, free of charge",
        "all rights all rights reserved " * 30_000, "The Apache License, the MIT License",
    ]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, restriction double")
    rows = with_licenses(docs).collect()
    for row in rows:
        assert row.restriction == 1.5
        assert sorted(map(tuple, row.licenses.notices)) == plain_notices(row.text or "")
        assert row.licenses.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", row.text or ""))
    assert len(rows) == len(texts)
    assert with_licenses(docs.limit(0)).count() == 0


def test_tags_announce_expressions(spark):
    texts = ["# SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0\nx", "SPDX-License-Identifier MIT", "License-Expression : 0BSD"]
    found = with_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).select("licenses.*").collect()
    assert [[n.label for n in r.notices] for r in found] == [["mit", "apache-2.0", "gpl-2.0"], [], ["0bsd"]]
    assert [r.restriction for r in found] == [0.7, 0.0, 0.1]


def test_result_of_all_documents(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = run_licenses(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        notices = plain_notices(texts[r.doc_id])
        places = [word for _, word, *_, base in notices if base]
        assert (r.n_base, r.first_word, r.last_word) == (len(places), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({n[0] for n in notices if n[-1]}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
