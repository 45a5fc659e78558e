"""Packing as an exact round trip of every document's token ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from grantlens.llm.packing import WindowPacker, pack_documents, run_packing
from grantlens.llm.tokens import read_tokenizer


def test_round_trip(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "It's 12\n\n  é😀", "<|endoftext|>", "a  <|endoftext|> b<|endoftext|><|endoftext|>\n<|endoftext", "one", "one", "very long " * 20_000]
    texts += [" " * 1_000_001, "a" + "\n" * 1_000_000 + "b", " \t\r\n" * 300_000 + "end", "x" * 500_000]
    texts += [" ".join(rng.choice(("alpha", "be's", "7", "\n")) for _ in range(rng.randrange(1500))) for _ in range(300)]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = pack_documents(docs, read_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))).collect()
    found, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        found[p.doc_id].append((p.start, ids, p.doc_tokens))
        windows[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        parts = sorted(found[i])
        ids = [x for _, part, _ in parts for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(n == len(ids) for *_, n in parts)
        assert [s for s, *_ in parts] == np.cumsum([0, *[len(p) for _, p, _ in parts]])[:-1].tolist()
    lengths = []
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 2048 and sum(n < 2048 for n in lengths) <= docs.rdd.getNumPartitions()


def test_checksums_are_those_of_the_token_ids(spark, sf0001):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    pieces = run_packing(spark, sf0001).collect()
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    assert all(zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))).count() == 0


def test_places_by_sum_of_squares():
    packer = WindowPacker(window=10)
    for size in (6, 6, 3):
        packer.add(size, np.zeros(size, "<u4"))
    assert packer.counts.tolist() == [0, 0, 0, 0, 0, 0, 1, 0, 0, 1, 0]


def test_open_windows_are_bounded():
    packer = WindowPacker(window=100, most_open=20)
    for doc in range(1000):
        packer.add(doc, np.full(60, doc, "<u4"))
        assert packer.counts.sum() <= 20
    packer.finish()
    assert sum(len(ids) for w in packer.closed for *_, ids in w) == 60_000
    assert len(packer.closed) == 600


def test_last_step_keeps_placed_documents():
    packer = WindowPacker(window=10)
    for doc, size in enumerate((9, 9, 9, 2)):
        packer.add(doc, np.zeros(size, "<u4"))
    packer.finish()
    windows = [[(doc, start, len(ids)) for doc, start, ids in w] for w in packer.closed]
    assert windows == [[(0, 0, 9), (3, 0, 1)], [(1, 0, 9), (3, 1, 1)], [(2, 0, 9)]]
