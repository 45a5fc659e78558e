"""Shards hold every record once, in gapless slots, and grow without other moves."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from grantlens.llm.sharding import shard_of, shuffle_into_shards, write_shards


def test_every_record_has_a_slot(spark, tmp_path):
    texts = [None, "", "é😀", "same", "same", "long " * 20_000]
    rows = [(i, texts[i % 6], f"s{i % 2}") for i in range(600)] + [(None, "x", None)] * 3 + [(7, "x", "y")] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    dealt = shuffle_into_shards(docs, 5, bucket_bytes=200_000).collect()
    assert sorted((tuple(r.record) for r in dealt), key=repr) == sorted(rows, key=repr)
    slots = defaultdict(list)
    for r in dealt:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(5))
    first = [r.record.doc_id for r in sorted((r for r in dealt if r.shard == 0), key=lambda r: r.slot)]
    assert first != sorted(first, key=lambda x: (x is None, x))
    write_shards(docs, str(tmp_path / "out"), 5)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert shuffle_into_shards(docs.limit(0), 5).count() == 0


def test_one_more_shard_only_takes(spark):
    keys = spark.range(4000).select(shard_of(F.col("id"), 7).alias("a"), shard_of(F.col("id"), 8).alias("b")).collect()
    moved = [r for r in keys if r.a != r.b]
    assert all(r.b == 7 for r in moved) and 380 < len(moved) < 620
