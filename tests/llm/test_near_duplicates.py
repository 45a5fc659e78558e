"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from grantlens.llm.near_duplicates import drop_near_duplicates, near_duplicates, similarity_sketch
from grantlens.llm.words import mix


def expected(rows, shingle, threshold):
    sets = {}
    for key, text in rows:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in words).split(" ") if w]
        runs = {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)} or ({tuple(words)} if words else set())
        sets[key] = runs
    group = {k: k for k in sets}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= threshold * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {k: (len(sets[k]), top(k), top(k) == k) for k in keys}


def made_up_documents():
    """Texts invented for the test: copies of copies, so that groups hold chains
    whose ends are far apart, beside unrelated and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for size in (8, 30, 60, 120, 200):
        text = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(25):
            texts.append(" ".join(text))
            text = list(text if rng.random() < 0.5 else texts[-1].split())
            text[rng.randrange(size)] = rng.choice(vocabulary)
    texts += [None, "", " \n", "one", "One", "two words", "two  WORDS", "é É", "long " * 30_000, texts[0], texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("shingle", "threshold"), [(3, 85), (5, 80)])
def test_equals_all_pairs(spark, shingle, threshold):
    rows = made_up_documents()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows, shingle, threshold)


def test_keeps_one_of_each_group_and_all_columns(spark):
    rows = [(3, "a b c d e f", "x", 1), (1, "a b c d e f", None, 2), (2, None, "y", 3), (None, "a b c d e f", "z", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string, set_key int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.set_key for r in kept.collect()) == [2, 3, 4]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_agree_as_often_as_sets_overlap():
    values = mix(np.arange(1000, dtype=np.uint64))
    share = [
        (similarity_sketch(values[s : s + 60], 170) == similarity_sketch(values[s + 12 : s + 72], 170)).mean()
        for s in range(0, 900, 15)
    ]
    assert abs(np.mean(share) - 48 / 72) < 0.03
