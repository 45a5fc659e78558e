"""Language models: a proper distribution, held-out accuracy and odd texts."""

from __future__ import annotations

import random
import time

import numpy as np

from grantlens.llm.language import LanguageModels, letter_runs, predicted_language, probability, run_languages, train_languages


def test_probabilities_sum_to_one():
    runs, counts = np.unique(letter_runs("abra cadabra bar card drab arab " * 3), return_counts=True)
    levels = LanguageModels({"x": (runs, counts)}).levels[0]
    context = runs[5] >> np.uint64(16) << np.uint64(16)
    seen = np.unique(runs & np.uint64(0xFFFF))
    rest = (1000 - len(seen)) * probability(levels, np.array([context | np.uint64(0x2603)]))[0]
    assert abs(probability(levels, context | seen).sum() + rest - 1) < 1e-9


def test_held_out_accuracy(spark, sf001):
    found = run_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_rejection(spark):
    rng = random.Random(3)
    draw = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    rows = [(i, draw(("ba", "lo", "mi")) if i % 2 else draw(("ech", "ung", "ß")), "ab"[i % 2]) for i in range(400)]
    models = train_languages(spark.createDataFrame(rows, "id long, text string, lang string"))
    texts = [None, "", "12 !?", "balomi lobami", "Echung ßungech", "zzz qqq xxx kkk", "balo " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.p for r in docs.select("doc_id", predicted_language(models, docs["text"], spark).alias("p")).collect()}
    assert [found[i].language for i in range(5)] == ["und", "und", "und", "b", "a"]
    assert found[3].accepted and found[6].language == "b" and not found[5].accepted and not found[0].accepted
    assert train_languages(spark.createDataFrame([], "id long, text string, lang string")).predict("abc")[0] == "und"


def test_only_letters_count():
    assert not any(len(letter_runs(t)) for t in ("½ ² ①", "²", "Ⅷ", "٣ 1_2", "\u0301", "😀"))
    assert len(letter_runs("हिन्दी")) == len("हिन्दी") + 1  # vowel signs stay inside the word


def test_languages_with_one_text_have_models(spark):
    labelled = spark.createDataFrame([(i, f"some words {i}", f"l{i:02}") for i in range(60)], "id long, text string, lang string")
    assert train_languages(labelled).languages == [f"l{i:02}" for i in range(60)]


def test_gaps_between_words_are_found_quickly():
    started = time.process_time()
    assert len(letter_runs("a b, " * 200_000)) == 800_000
    assert time.process_time() - started < 3
    assert letter_runs("\U00010400x😀y").tolist() == letter_runs("\U00010428x y").tolist()  # a letter and a sign of further planes
