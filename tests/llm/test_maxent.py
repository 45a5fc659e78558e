"""Scores: exact word frequencies, a proper distribution, and gain on held-out text."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm.maxent import SUM_PARTS, pair_model, run_scores, score_texts


def split(text):
    return (text or "").encode().lower().split() + [None]


@pytest.mark.parametrize("head_words", [1 << 19, 40])
def test_word_frequencies(spark, head_words):
    texts = ["the cat sat", None, "", "The dog é", "the unseen", "cat " * 20_000, "the cat sat"] + [f"w{i % 50} the x{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 4 for w in split(t))
    total = sum(counts.values())
    rows = score_texts(docs, F.col("doc_id") % 5 != 4, head_words=head_words).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = split(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * len(words) and r.score < 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_beats_word_frequencies_on_held_out_text(spark, size):
    rows = run_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], size)).where("held_out").collect()
    score, base = sum(r.score for r in rows), sum(r.base_score for r in rows)
    print(f"{size}: {100 * (1 - score / base):.2f} % better")
    assert score > 0.97 * base


def test_rare_words_depend_on_the_words_before(spark):
    """Words of one class and one frequency, each seen after another word only."""
    pairs = [(f"left{i}x", f"right{i}x") for i in range(200)]
    texts = [(0, f"{a} {b}") for a, b in pairs * 3] + [(1, "left7x right7x"), (2, "left7x right8x"), (3, "left7x so right7x"), (4, "left7x so right8x")]
    texts += [(0, f"{a} so {b}") for a, b in pairs * 3]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") == 0).where("doc_id > 0").collect()}
    assert score[1] > score[2] + 1 and score[3] > score[4] + 0.5


def test_pair_model_is_a_distribution():
    rng = np.random.default_rng(1)
    before, words = rng.integers(0, 9, 500), rng.integers(0, 40, 500)
    prior = np.full(51, 1 / 51)
    every = np.arange(51)
    for b in range(10):  # the last was never seen
        found, _ = pair_model(np.append(before, np.full(51, b)), np.append(words, every), np.repeat([1, 0], [500, 51]), prior)
        assert abs(found[500:].sum() - 1) < 1e-9


def test_first_words_sum_to_one(spark):
    """P(word, end) over all one-word texts, P(end) and an unseen word of each class
    can't exceed one."""
    texts = [f"a{i % 9} b{i % 7} c" for i in range(80)]
    words = sorted({w for t in texts for w in t.split()})
    docs = spark.createDataFrame([(0, t) for t in texts] + [(1, w) for w in ["", *words]], "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") == 0).where("doc_id = 1").collect()
    assert np.sum([10**r.score for r in found]) <= 1


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_sums_reach_the_driver_in_few_parts(spark, monkeypatch):
    kind, parts = type(spark.range(1)), []
    repartition, collect = kind.repartition, kind.collect

    def counted(df):
        rows = collect(df)
        parts.extend([len(rows)] if "sums" in df.columns else [])
        return rows

    monkeypatch.setattr(kind, "repartition", lambda df, n, *keys: repartition(df, 40, *keys))
    monkeypatch.setattr(kind, "collect", counted)
    texts = spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', id, id % 7, 'a', id % 5, 'b') AS text")
    score_texts(texts, F.lit(True))
    assert parts and max(parts) <= SUM_PARTS
