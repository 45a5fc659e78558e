"""Token alignment against a plain comparison of all token pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from grantlens.llm.alignment import run_alignment, score_alignment
from grantlens.llm.tokens import read_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json")), file.read()


def expected(texts, files):
    """Every result by comparing each A token with each B token."""
    tokenizer, pieces = Tokenizer.from_str(files[0].text), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    tokenizer.encode_special_tokens = True
    decode = {chr(i): i for i in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    decode |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if chr(b) not in decode)}

    def spans(tokens):
        at, out = 0, []
        for i, token in tokens:
            out.append((at, at + len(token), i))
            at += len(token)
        return out, b"".join(t for _, t in tokens)

    rows = []
    for text in texts:
        whole = b" " + (text or "").encode()
        a, a_text = spans([(i, bytes(decode[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids])
        b, b_text = spans(
            [
                (i, bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
                for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text or ""))
            ]
        )
        if not text or a_text != whole or b_text != whole:
            rows.append((0, 0, [], []))
            continue
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups, start = [], 0
        for cut in cuts:
            inside = lambda side: ",".join(str(i) for s, e, i in side if start <= s and e <= cut)
            groups.append(f"{inside(a)}|{inside(b)}")
            start = cut
        rows.append((len(a), len(b), groups, [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (
            n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in rows
    ]


def test_equals_all_pairs(spark, files):
    rng = random.Random(3)
    words = ["tokens", "naïve", "2024", "the", "der", "'s", "\n", "  ", "　", "😀", "<|endoftext|>", "<s>", "<0x41>", "中文", "é"]
    texts = [None, "", " ", "a", "a", "  two", "▁", "\x00 nul", "tab\there\r\n", "end ", "the the the"]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, row string")
    for blocks in (2_000_000, 50):
        found = {r[0]: tuple(r)[1:] for r in score_alignment(docs, *files, broadcast_pairs=blocks).collect()}
        assert [found[i] for i in range(len(texts))] == expected(texts, files)


def test_no_rows_and_long_text(spark, files):
    assert score_alignment(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
    rows = [(None, " " * 1_000_001 + "x"), (None, "word " * 200_000)]
    found = score_alignment(spark.createDataFrame(rows, "doc_id long, text string"), *files).collect()
    assert all(r.doc_id is None and r.n_links >= max(r.n_a, r.n_b) > 60_000 for r in found)


def test_all_documents_have_a_row(spark, sf0001):
    found = run_alignment(spark, sf0001)
    assert found.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert found.where("n_links < greatest(n_a, n_b) OR n_best > n_links OR count_sum < n_links").count() == 0
