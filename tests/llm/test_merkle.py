"""Fingerprints: equality, located edits, and the comparison with the next document."""

from __future__ import annotations

import hashlib
import random

from grantlens.llm.merkle import compare_with_next, edited_paragraphs, fingerprints, likeness, tree


def made_up_text(rng, lines):
    return "\n".join(" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 30))) + "." for _ in range(lines))


def test_edits_are_located():
    lines = made_up_text(random.Random(1), 200).split("\n")
    changed = [*lines]
    changed[57] += " more"
    del changed[120]
    one, other = tree("\n".join(lines)), tree("\n".join(changed))
    assert edited_paragraphs(one, other) == ([57, 120], [57])
    assert edited_paragraphs(one, one) == ([], []) and one.root != other.root
    assert 0.97 < likeness(one.fingerprint(), other.fingerprint()) < 1
    assert len({tree(t).root for t in ("", "\n", "a", "a\n", "\na", "a b", "a  b")}) == 7


def test_compares_with_next_document(spark):
    rng = random.Random(2)
    texts = {i * 3: made_up_text(rng, rng.randrange(1, 12)) for i in range(300)}
    texts |= {7: None, 8: "", 10: "é😀" * 5, 11: texts[0], 13: "word " * 40_000}
    rows = [(i, t, "x") for i, t in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string")
    found = {r.doc_id: r for r in compare_with_next(docs).collect()}
    keys = sorted(texts)
    assert sorted(found) == keys
    for key, following in zip(keys, [*keys[1:], keys[0]], strict=True):
        text, after, r = texts[key] or "", texts[following] or "", found[key]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (tree(text).fingerprint(), tree(edited).fingerprint())
        if len(text) > 300:
            assert r.near_edited > 0.5 > r.near_next
    assert found[0].fingerprint == found[11].fingerprint
    one = compare_with_next(docs.where("doc_id = 3")).collect()
    assert len(one) == 1 and one[0].near_next == 1
    assert compare_with_next(docs.limit(0)).count() == 0
    marked = fingerprints(docs).select("doc_id", "fingerprint").collect()
    assert all(r.fingerprint == found[r.doc_id].fingerprint for r in marked)
