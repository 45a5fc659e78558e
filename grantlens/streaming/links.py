"""Streaming inventor and assignee links: per-inventor patent counts and the
patent-inventor-company bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans.batches import merged_bridge, new_links
from grantlens.plans.clean import CLEAN_TABLES_SQL, stripped_patent_id
from grantlens.sources.tables import AppendLog, TableStore
from grantlens.streaming.patents import commit_batches
from grantlens.streaming.source import stream_extract

_COUNTS = "inventor_id string, patent_count long, _batch string"


def stream_inventor_counts(
    spark: SparkSession, source_dir: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct patents per inventor, maintained as inventor rows arrive.

    Distinct (inventor, patent) pairs are kept by streaming deduplication and
    counted by a streaming aggregation (both in the state store). Each
    micro-batch commits its updated counts; after a run the new updates are merged
    into a table with one row for each inventor, which readers use."""
    raw = stream_extract(spark, source_dir, "inventor_raw", max_files_per_trigger)
    pairs = (
        raw.where(F.col("inventor_id").isNotNull() & F.col("patent_id").isNotNull())
        .select("inventor_id", stripped_patent_id("patent_id").alias("patent_id"))
        .where(F.col("patent_id").isNotNull())
        .dropDuplicates(["inventor_id", "patent_id"])
    )
    counts = pairs.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("patent_count"))
    log, store = AppendLog(spark, f"{target}/updates"), TableStore(spark, f"{target}/current")
    commit_batches(counts, log, target, lambda batch: {"counts": batch}, mode="update")

    current = store.read_parquet("counts") if store.current_run() else spark.createDataFrame([], _COUNTS)
    merged = current.agg(F.max("_batch")).first()[0] or ""
    latest = log.applied()[-1:]
    if latest and latest[0] > merged:
        new = log.read("counts", "inventor_id string, patent_count long", after=merged)
        # Counts only grow, so an inventor's largest count is the latest one.
        rows = current.select("inventor_id", "patent_count").unionByName(new)
        rows = rows.groupBy("inventor_id").agg(F.max("patent_count").alias("patent_count"))
        run = store.new_run()
        current = run.write_parquet("counts", rows.withColumn("_batch", F.lit(latest[0])))
        run.commit()
    return current.select("inventor_id", "patent_count")


def stream_relationships(
    spark: SparkSession, source_dir: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The bridge, maintained as inventor and assignee rows arrive on two streams.
    Each micro-batch commits its new pairs and the rows they create against all
    pairs seen so far; a patent with pairs on one side only has null on the other."""
    inv = stream_extract(spark, source_dir, "inventor_raw", max_files_per_trigger)
    asg = stream_extract(spark, source_dir, "assignee_raw", max_files_per_trigger)
    inv = inv.select(F.col("patent_id").alias("raw_id"), F.lit("inventor").alias("side"), F.col("inventor_id").alias("id"))
    asg = asg.select(F.col("patent_id").alias("raw_id"), F.lit("company").alias("side"), F.col("assignee_id").alias("id"))
    log = AppendLog(spark, f"{target}/links")

    def parts(batch: DataFrame) -> dict[str, DataFrame]:
        pairs = lambda side: batch.where(F.col("side") == side).select("raw_id", F.col("id").alias(f"{side}_id")).distinct()
        return new_links(log, pairs("inventor"), pairs("company"))

    commit_batches(inv.unionByName(asg).where("raw_id IS NOT NULL"), log, target, parts)
    return merged_bridge(log)


def run_stream_inventor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from grantlens.plans.jobs import job_folder

    return stream_inventor_counts(spark, source_dir, job_folder(spark, "stream_inventor_counts", source_dir))


def run_stream_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    from grantlens.plans.jobs import job_folder

    return stream_relationships(spark, source_dir, job_folder(spark, "stream_relationships", source_dir))


# Reference SQL (DuckDB dialect): the result once both streams are read.
STREAM_INVENTOR_COUNTS_SQL = CLEAN_TABLES_SQL + " SELECT inventor_id, patent_count FROM inventor_counts"
STREAM_RELATIONSHIPS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM relationships"
