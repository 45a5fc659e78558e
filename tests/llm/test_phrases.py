"""Phrases against plain counting of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from grantlens.llm.phrases import SHARE_BITS, _count_phrases, _count_runs, phrase_counts, score_phrases, top_phrases, word_paths

SCHEMA = "text string, lang string, phrase int, f int"


def counted(rows) -> dict[tuple[str, tuple[str, ...]], int]:
    counts = Counter()
    for text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ()] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts


def expected(rows, least: int, limit: int) -> list[tuple]:
    f = counted(rows)
    found = {}
    phrases = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    for (lang, words), a in phrases.items():
        cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        longer = [n for (other, w), n in phrases.items() if other == lang and len(w) > len(words)
                  and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if all(100 * n < 80 * a for n in longer):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, i + 1, p.decode(), -a, l, r, f[lang, ()], -s)
        for lang, best in found.items() for i, (s, a, p, l, r) in enumerate(sorted(best)[:limit])
    )


def texts() -> list[tuple]:
    rng = random.Random(5)
    words = ["the", "New", "york", "São", "a", "b", "中", "\x00", "\x1c", "x\xa0y", "de", "Ａ"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! "]
    line = lambda n: "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
    rows = [(line(rng.randrange(80)), rng.choice(("en", "de", None)), 1, 1) for _ in range(200)]
    passage = "All rights reserved by the very same owner of this page"
    return rows + [(passage, "en", 1, 1)] * 40 + [(None, "en", 1, 1), ("", None, 1, 1), (" .\t", "fr", 1, 1), ("a " * 5000, "long", 1, 1)]


def test_equals_plain_counting(spark):
    rows = texts()
    for words in (1_500_000, 300):  # one graph a task, and many
        found = top_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), limit=60, graph_words=words)
        assert sorted(map(tuple, found.collect())) == expected(rows, 30, 60)


def test_a_full_map_of_pairs_changes_nothing(spark):
    rows = texts()
    counts = phrase_counts(word_paths(spark.createDataFrame(rows, SCHEMA)), map_bits=64)
    f = {(k[0], " ".join(k[1])): n for k, n in counted(rows).items() if n >= 30 or not k[1]}
    assert {(r.lang, r.phrase): r.f for r in counts.collect()} == {k: n for k, n in f.items() if n}


def test_a_repeated_passage_is_one_path(spark):
    rows = [("one two three four five six seven", "en", 1, 1)] * 9
    paths = word_paths(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert [tuple(r) for r in paths] == [("en", "one two three four five six seven", 7, 9)]


def test_run_counts_travel_packed(spark):
    text = " ".join(f"w{i}" for i in range(20_000))
    paths = word_paths(spark.createDataFrame([(text, "en", 1, 1)], SCHEMA).coalesce(1))
    packed = paths.mapInArrow(_count_runs(range(2, 3), 30, None), "share int, keys binary, sums binary")
    rows, pairs = packed.agg(F.count("share"), F.sum(F.length("keys")) / 4).first()
    assert rows <= 1 << SHARE_BITS and pairs == 19_999


def test_phrase_counts_travel_packed(spark):
    text = " ".join(f"word{i % 5000}" for i in range(20_000))
    paths = word_paths(spark.createDataFrame([(text, "en", 1, 1)], SCHEMA).coalesce(1))
    known = spark.sparkContext.broadcast(np.full(1, 2**64 - 1, np.uint64))
    packed = paths.mapInArrow(_count_phrases(2, known), "lang string, share int, n long, size long, packed binary")
    rows, phrases, size = packed.agg(F.count("share"), F.sum("n"), F.sum(F.length("packed"))).first()
    assert rows <= 1 << SHARE_BITS and phrases == 10_001 and size < 20 * phrases


def test_counts_beyond_24_bits(spark):
    paths = spark.createDataFrame([("en", "a b", 2, 17_000_000), ("en", "b a b", 3, 17_000_000), ("en", "c", 1, 9)], "lang string, words string, edges long, times long")
    found = {r.phrase: r.f for r in phrase_counts(paths, least=30_000_000).collect()}
    assert found == {"": 85_000_009, "a": 34_000_000, "b": 51_000_000, "a b": 34_000_000}


def test_scores_beyond_64_bits(spark):
    n = 8 * 10**18
    counts = spark.createDataFrame([("en", "a", n), ("en", "b", n), ("en", "a b", n - 1), ("en", "", n)], "lang string, phrase string, f long")
    assert score_phrases(counts).select("score").collect() == [(2_000_000 * (n - 1) // (2 * n),)]


def test_no_rows(spark):
    assert top_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert top_phrases(spark.createDataFrame([(None, None, 1, 1)], SCHEMA).where(F.lit(True))).count() == 0
