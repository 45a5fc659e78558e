"""Secrets against a plain search; all credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import string

from grantlens.llm.secrets import FORMATS, labelled_samples, mask_secrets, train_ratios, with_secrets

KEYS = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
PLAIN = {
    "assign": (KEYS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def expected(text):
    found = [(m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if ok(m)]
    return sorted(found)


def test_known_formats_equal_plain_search(spark):
    rng = random.Random(2)
    parts = ["password=", "token=token:abcdefgh ", 'API_KEY": "', "😀é ", "abc", "0123456789abcdef", "AKIA", "ABCDEFGH12345678", " ", "\n", "secret : ", "'"]
    texts = [None, "", "x" * 300_000, "a1" * 100_000, "ſecret=abcdefgh"] + ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in with_secrets(docs, [0.0] * 128 * 128, "found").collect():
        assert [tuple(s) for s in r.found] == expected(texts[r.doc_id]), texts[r.doc_id]


def test_identifiers_are_no_secrets_and_keys_are(spark, sf001):
    """Both rates, on names and keys that the models have not seen."""
    rng = random.Random(9)
    plain = [
        "550e8400-e29b-41d4-a716-446655440000", "backup_2021-03-15_10-22-05", "img_20230614_183012_HDR",
        "flight-LH2034-20240511-FRA", "release-v12-build-20240511",
    ]
    words = ["report", "invoice", "Summary", "node", "cluster", "photo", "draft", "eu_west", "server", "Ticket"]
    for _ in range(200):
        a, b, day = rng.choice(words), rng.choice(words), f"20{rng.randrange(10, 30)}{rng.randrange(1, 13):02}{rng.randrange(1, 29):02}"
        plain.append(rng.choice((f"{a}-{b}-{day}-v{rng.randrange(40)}", f"{a}_{b}_{rng.randrange(10**6)}_final", f"{day}_{a}_{b}_copy2")))
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(28, 44))) + "a7" for _ in range(200)]
    ratios = train_ratios(labelled_samples(spark.read.parquet(f"{sf001}/documents.parquet").select("text")))
    docs = spark.createDataFrame([(i, f"see {v} now") for i, v in enumerate(plain + keys)], "doc_id long, text string")
    flagged = {r.doc_id for r in with_secrets(docs, ratios, "found").collect() if r.found}
    assert not flagged & set(range(5))
    assert len([i for i in flagged if i < len(plain)]) <= 0.02 * len(plain)
    assert len([i for i in flagged if i >= len(plain)]) >= 0.95 * len(keys)


def test_random_strings_stand_out_and_are_masked(spark):
    rng = random.Random(4)
    syllables = ["con", "fig", "ur", "ation", "men", "_", "en", "vi", "ron", "ment", "doc", "man", "age", "in", "ter", "pret"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(2, 7))) for _ in range(3000)]
    draw = lambda n, letters=string.ascii_letters + string.digits: "".join(rng.choices(letters, k=n))
    rows = [(i, " ".join(rng.choices(words, k=20)) + f" token={draw(40)}", 1) for i in range(200)]
    new = draw(30) + "7x"
    rows += [(200, f"é see {new} there", 2), (201, "see configuration_management2_of_the_environment", 3), (202, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    ratios = train_ratios(labelled_samples(docs.select("text")))
    found = {r.doc_id: r.found for r in with_secrets(docs, ratios, "found").where("doc_id >= 200").collect()}
    assert [tuple(s) for s in found[200]] == [(6, len(FORMATS), 38, "random")] and not found[201] and not found[202]
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[200] == "é see [secret] there" and texts[201] == rows[201][1] and texts[202] is None
    assert texts[0].endswith(" [secret]") and len(texts) == len(rows)
    assert mask_secrets(docs.limit(0)).count() == 0
