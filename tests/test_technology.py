"""Country pairs, classes and terms against plain Python over small made-up tables."""

from __future__ import annotations

import math
import re
import time
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grantlens.operators.sets import value_pairs, with_margins
from grantlens.plans import technology
from grantlens.plans.model import PatentData


def test_pairs_of_values(spark):
    rows = [("p", "b"), ("p", "a"), ("p", "a"), ("p", "c"), ("p", None), ("q", "a"), ("q", None), (None, "x"), (None, "y")]
    rows += [("hot", "abc"[i % 3]) for i in range(3000)]
    found = value_pairs(spark.createDataFrame(rows, "k string, v string"), ["k"], "v", ("x", "y")).collect()
    three = [("a", "b"), ("a", "c"), ("b", "c")]
    assert sorted(map(tuple, found), key=repr) == sorted(
        [("p", *t) for t in three] + [("hot", *t) for t in three] + [(None, "x", "y")], key=repr
    )


def test_margins(spark):
    cells = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 4)], "r string, c string, n long")
    found = {tuple(r) for r in with_margins(cells, "r", "c", "n").collect()}
    assert found == {("a", "x", 1, 3, 5, 7), ("a", "y", 2, 3, 2, 7), ("b", "x", 4, 4, 5, 7)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_emerging_terms(spark, request, folder):
    data = PatentData.read(spark, request.getfixturevalue(folder))
    category = {r.patent_id: r.category for r in data.categories.select("patent_id", "category").collect()}
    sizes, used = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for p in data.patents.where(F.col("year").between(2010, 2025)).collect():
        if p.patent_id in category:
            late = p.year >= 2017
            sizes[category[p.patent_id]][late] += 1
            texts = [re.findall(r"[^\W_]+", (t or "").lower()) for t in (p.title, p.abstract)]
            for term in {w for t in texts for w in t} | {f"{a} {b}" for t in texts for a, b in zip(t, t[1:], strict=False)}:
                used[category[p.patent_id], term][late] += 1
    expected = defaultdict(list)
    for (name, term), (a, b) in used.items():
        early, recent = sizes[name]
        share = (a + b) / (early + recent)
        if early and recent and share < 1:
            score = (b / recent - a / early) / math.sqrt(share * (1 - share) * (1 / early + 1 / recent))
            if score > 0:
                expected[name].append((-round(score, 9), term, a, b))
    found = defaultdict(list)
    for r in technology.emerging_terms(data).orderBy("category", "rank").collect():
        found[r.category].append((r.rank, r.term, r.early_patents, r.recent_patents, round(r.score, 9)))
    assert found == {c: [(i + 1, t, a, b, -s) for i, (s, t, a, b) in enumerate(sorted(rows)[:20])] for c, rows in expected.items()}


def test_terms_do_not_span_title_and_abstract(spark):
    text = spark.createDataFrame([("One two", None), ("", "x")], "title string, abstract string")
    assert [r[0] for r in text.select(technology._terms("title")).collect()] == [["one", "two", "one two"], []]


def test_pairs_need_two_classes(spark):
    sets = spark.createDataFrame([(["a", "b", "c", "d"],), (["a"],), ([],)], "v array<string>")
    found = [[tuple(p) for p in r[0]] for r in sets.select(technology.pairs_within(F.col("v"), ("x", "y"))).collect()]
    assert found == [list(combinations("abcd", 2)), [], []]


def test_terms_of_a_long_text_are_found_in_one_pass(spark):
    rows = [("1", 2012, "old"), ("2", 2013, None), ("3", 2020, "lamp " * 30_000), ("4", 2021, "Lamp lamp")]
    patents = spark.createDataFrame(rows, "patent_id string, year int, abstract string").withColumn("title", F.lit(None).cast("string"))
    data = PatentData.from_tables(spark, {"patents": patents, "categories": patents.select("patent_id", F.lit("x").alias("category"))})
    started = time.monotonic()
    found = [tuple(r)[:5] for r in technology.emerging_terms(data).collect()]
    assert time.monotonic() - started < 30
    assert found == [("x", 1, "lamp", 0, 2), ("x", 2, "lamp lamp", 0, 2)]
