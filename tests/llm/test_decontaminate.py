"""Benchmark hits against a search word by word."""

from __future__ import annotations

import random
import re

from grantlens.llm.decontaminate import drop_contaminated, with_benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return [(m.start(), m.end(), m[0]) for m in WORD.finditer("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))]


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = [w for *_, w in words(other)]
        size = min(13, len(other))
        for i in range(len(other) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if [w for *_, w in own[j : j + size]] == other[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    covered = {p for k in hit for p in range(own[k][0], own[k][1])}
    return len(own), len(hit), sorted(found), covered


def made_up_rows():
    """Documents invented for the test, some with passages of the items."""
    rng = random.Random(3)
    vocabulary = ["Aa", "b", "cé", "ß1", "dd", "E", "Ünd"]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(n))) for k, n in enumerate((1, 3, 13, 14, 40))]
    items = [(k + 1, t) for k, t in items if k] + [(9, ""), (10, None), (None, "zz"), (11, items[3][1])]
    docs = [None, "", "...", "b", "word " * 50_000]
    for _ in range(60):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(50))]
        if rng.random() < 0.6:
            passage = (rng.choice(items)[1] or "").split()
            text[5:5] = passage[rng.randrange(3) :]
        docs.append(rng.choice([" ", ", ", "\n😀 -", " "]).join(text))
    return list(enumerate(docs)), items


def test_equals_word_by_word_search(spark):
    docs, items = made_up_rows()
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    texts = dict(docs)
    for block_chars in (10**6, 100):
        for r in with_benchmark_hits(*frames, block_chars=block_chars).collect():
            n, hit, found, covered = expected(texts[r.doc_id][:400] if texts[r.doc_id] else None, [x for x in items if x[0]])
            f = r.found
            if len(texts[r.doc_id] or "") < 400:
                assert (f.n_words, f.n_hit, f.items) == (n, hit, found)
                assert covered <= {p for s in f.spans for p in range(s.start, s.end)}
            else:
                assert f.n_words == len(words(texts[r.doc_id])) and (f.n_hit > 0) == (hit > 0)


def test_drops_contaminated_and_keeps_columns(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, passage, "a"), (2, passage + " x" * 500, "b"), (3, None, None), (3, "clean", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 3]
    assert drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 4
    assert drop_contaminated(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).count() == 0
