"""Benchmark passages in documents, found with an Aho-Corasick automaton.

Every run of ``window`` words of a benchmark text is a pattern; a shorter text is
one pattern. The automaton scans each normalised document once, and its hits are
mapped back to offsets of the original text."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.sources.fs import work_dir

WINDOW = 13
#: Characters of benchmark text in one automaton; more text takes further passes.
BLOCK_CHARS = 16_000_000

#: Keeps 0-9, a-z and all bytes of non-ASCII letters, lowers A-Z, blanks the rest.
_NORMAL = bytes(
    c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
_FOUND = (
    "struct<n_words: long, n_hit: long, items: array<string>, ranges: array<struct<first: long, last: long>>, "
    "spans: array<struct<start: long, end: long>>>"
)


def _automaton(items: list[tuple[str, bytes]], window: int) -> ahocorasick.Automaton:
    owners, lengths = defaultdict(set), {}
    for item, text in items:
        words = text.translate(_NORMAL).split()
        for i in range(max(len(words) - window + 1, min(len(words), 1))):
            run = words[i : i + window]
            pattern = b" %b " % b" ".join(run)
            owners[pattern].add(item)
            lengths[pattern] = len(run)
    automaton = ahocorasick.Automaton()
    for pattern, names in owners.items():
        automaton.add_word(pattern.decode("latin-1"), (lengths[pattern], tuple(names)))
    if owners:
        automaton.make_automaton()
    return automaton


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last positions of the runs of true values."""
    steps = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _scan(text: bytes | None, automaton: ahocorasick.Automaton, before: dict | None) -> dict:
    normal = (text or b"").translate(_NORMAL)
    words = normal.split()
    line = b" %b " % b" ".join(words)
    hits = list(automaton.iter(line.decode("latin-1"))) if words and len(automaton) else []
    if not hits:
        return before or {"n_words": len(words), "n_hit": 0, "items": [], "ranges": [], "spans": []}
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(gaps, [at for at, _ in hits])
    hit, found = np.zeros(len(words), bool), set(before["items"] if before else ())
    for end, (_, (length, items)) in zip(ends.tolist(), hits, strict=True):
        hit[end - length : end] = True
        found.update(items)
    for r in before["ranges"] if before else ():
        hit[r["first"] : r["last"]] = True
    firsts, lasts = _runs(hit)
    starts, stops = _runs(np.frombuffer(normal, np.uint8) != 32)
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return {
        "n_words": len(words),
        "n_hit": int(hit.sum()),
        "items": sorted(found),
        "ranges": [{"first": a, "last": b} for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)],
        "spans": [
            {"start": a, "end": b}
            for a, b in zip(points[starts[firsts]].tolist(), points[stops[lasts - 1]].tolist(), strict=True)
        ],
    }


def _scanner(items: Broadcast, window: int):
    arrow_type = pa.struct(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("items", pa.list_(pa.string())),
            ("ranges", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ]
    )

    @F.arrow_udf(_FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _automaton(items.value, window)
        for texts, before in batches:
            found = [_scan(t, automaton, b) for t, b in zip(texts.to_pylist(), before.to_pylist(), strict=True)]
            yield pa.array(found, arrow_type)

    return scan.asNondeterministic()  # so that a filter on the result doesn't scan twice


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str = "found",
    window: int = WINDOW,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``documents`` with a struct column ``name``: n_words, n_hit (words inside an
    occurrence of a pattern), items (ids as sorted strings), ranges (hit words,
    end exclusive) and spans (hit text in code points, end exclusive).

    Texts that are null or hold no words have no hits. Benchmark rows with a null
    id or text are left out; repeated ones count once. ``name`` must be new."""
    work_dir(documents.sparkSession)
    items = benchmark.where(F.col(item_column).isNotNull() & F.col(item_text_column).isNotNull()).select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("binary").alias("text")
    )
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    out = documents.withColumn(name, F.lit(None).cast(_FOUND))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        sent = documents.sparkSession.sparkContext.broadcast([(r.item, bytes(r.text)) for r in part.collect()])
        out = out.withColumn(name, _scanner(sent, window)(F.col(text_column).cast("binary"), F.col(name)))
        if block + 1 < blocks:
            out = out.checkpoint()
    return out


def is_contaminated(found: Column) -> Column:
    """At least one hit word, and a twentieth or more of all words."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones, all columns as they were."""
    name = "found"
    while name in documents.columns:
        name += "_"
    scanned = with_benchmark_hits(documents, benchmark, name)
    return scanned.where(~is_contaminated(F.col(name))).drop(name)


def run_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items and hit words of every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )
