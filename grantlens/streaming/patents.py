"""Streaming grant records: first-arrival deduplication, clean patents and
per-year counts.

Each micro-batch keeps the earliest row (file path, then position) of every patent
id that earlier ones did not bring, and commits the result once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans.batches import new_grants, with_abstracts
from grantlens.plans.clean import CLEAN_TABLES_SQL
from grantlens.schemas import PATENTS
from grantlens.sources.raw import read_extract
from grantlens.sources.tables import AppendLog
from grantlens.streaming.source import stream_extract


def commit_batches(
    stream: DataFrame, log: AppendLog, target: str, parts: Callable[[DataFrame], dict[str, DataFrame]], mode: str = "append"
) -> None:
    """Process what is available and stop. Each micro-batch is one commit of ``log``
    that holds ``parts(batch)``; a repeated one is skipped."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if not log.is_applied(key):
            log.append(key, parts(batch))

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(apply)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_clean_patents(
    spark: SparkSession,
    source_dir: str,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean grant records as they arrive into an insert-only patents table.
    Processes what is available, stops, and returns the table; rerunning resumes
    from the checkpoint."""
    raw = stream_extract(spark, source_dir, "patent_raw", max_files_per_trigger)
    abstracts = read_extract(spark, source_dir, "abstract_raw")
    log = AppendLog(spark, f"{target}/grants")

    def parts(batch: DataFrame) -> dict[str, DataFrame]:
        return {"patents": with_abstracts(new_grants(log, batch, F.struct("_file", "_row")), abstracts)}

    commit_batches(raw, log, target, parts)
    return log.read("patents", PATENTS)


def stream_yearly_counts(
    spark: SparkSession,
    source_dir: str,
    target: str,
    y0: int = 1976,
    y1: int = 2025,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Patents per grant year, maintained as grant records arrive.

    Each micro-batch commits its new patent ids and their per-year counts; the
    result sums the counts."""
    raw = stream_extract(spark, source_dir, "patent_raw", max_files_per_trigger)
    log = AppendLog(spark, f"{target}/deltas")

    def parts(batch: DataFrame) -> dict[str, DataFrame]:
        new = new_grants(log, batch, F.struct("_file", "_row"))
        years = new.select(F.year(F.try_to_date("patent_date", "yyyy-M-d")).cast("int").alias("year"))
        yearly = years.where("year IS NOT NULL").groupBy("year").agg(F.count(F.lit(1)).alias("patent_count"))
        return {"patents": new.select("patent_id"), "yearly": yearly}

    commit_batches(raw, log, target, parts)
    yearly = log.read("yearly", "year int, patent_count long")
    return (
        yearly.where(F.col("year").between(y0, y1))
        .groupBy("year")
        .agg(F.sum("patent_count").cast("long").alias("patent_count"))
        .orderBy("year")
    )


def run_stream_clean_patents(spark: SparkSession, source_dir: str) -> DataFrame:
    from grantlens.plans.jobs import job_folder

    return stream_clean_patents(spark, source_dir, job_folder(spark, "stream_patents", source_dir))


def run_stream_yearly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from grantlens.plans.jobs import job_folder

    return stream_yearly_counts(spark, source_dir, job_folder(spark, "stream_yearly", source_dir))


# Reference SQL (DuckDB dialect): the result once the whole stream is read.
STREAM_CLEAN_PATENTS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM patents"
STREAM_YEARLY_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT year, patent_count FROM yearly WHERE year BETWEEN 1976 AND 2025 ORDER BY year
"""
