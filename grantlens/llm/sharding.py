"""Shuffle records into shards in two passes, with DataFrame functions only.

The first pass scatters records by seeded hashes: the key picks the shard by
rendezvous hashing, so that a further shard takes records only into itself, and a
hash of the whole record picks one of many cells of the shard. Neighbouring cells
form buckets that fit into memory. The second pass gives each bucket a Fisher-Yates
shuffle and numbers its records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of a bucket, which one task shuffles in memory.
BUCKET_BYTES = 32_000_000
#: Cells of each shard; a shard can be split into so many buckets.
CELLS = 4096


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash with ``key`` is largest. Null keys share one."""
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.struct(F.xxhash64(F.lit(seed), key, shard).alias("draw"), shard.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    key_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """(record, shard, slot) for every row: ``record`` holds all columns as they
    were, slots number a shard's records from 0 without gaps, in random order.

    Shards depend on key, shard count and seed alone; rows with equal keys share a
    shard, but are spread over its buckets unless all of their columns are equal.
    The order within a bucket is drawn anew by each run."""
    record = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    placed = records.select(
        record.alias("record"),
        shard_of(F.col(key_column), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), record), F.lit(CELLS)).alias("cell"),
    )
    size = F.coalesce(F.octet_length(F.col("record")[text_column]), F.lit(0)) + 16
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (  # one row for each cell at most, whatever the number of records
        placed.groupBy("shard", "cell")
        .agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select(
            "shard",
            "cell",
            F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / bucket_bytes).alias("bucket"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"),
        )
    )
    buckets = (
        placed.join(F.broadcast(cells), ["shard", "cell"])
        .repartition("shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.min("first_slot").alias("first_slot"), F.collect_list("record").alias("records"))
    )
    dealt = buckets.select("shard", "first_slot", F.posexplode(F.shuffle("records", F.lit(seed))).alias("at", "record"))
    return dealt.select("record", "shard", (F.col("first_slot") + F.col("at")).alias("slot"))


def write_shards(records: DataFrame, path: str, shards: int, **options) -> None:
    """Write the shuffled records as Parquet, one folder for each shard."""
    shuffle_into_shards(records, shards, **options).write.partitionBy("shard").parquet(path)


def run_sharding(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """All documents shuffled into 40 shards; the key and the shard count decide."""
    dealt = shuffle_into_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), shards)
    text = F.coalesce("record.text", F.lit(""))
    return dealt.select(
        "record.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("record.doc_id"), shards + 1).alias("grown_shard"),
    )
