"""Set aside raw rows that cleaning can't use, each with its reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions import strip_text
from grantlens.plans.clean import CLEAN_TABLES_SQL, grant_date, sql_null_token, sql_strip
from grantlens.plans.jobs import concurrently, job_folder
from grantlens.schemas import RAW_COLUMNS
from grantlens.sources.fs import work_dir
from grantlens.sources.raw import read_extract
from grantlens.sources.tables import TableStore

#: Most unmatched keys sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _mark_unmatched(rows: DataFrame, key: Column, known: DataFrame, name: str) -> DataFrame:
    """``rows`` with a flag ``name``: the key is neither null nor in the one column of ``known``.

    Only distinct keys are compared, so a key that many rows share is met once, and rows
    are joined with the keys found missing, of which there are few in most extracts."""
    keys = rows.select(key.alias("_key")).where(F.col("_key").isNotNull()).distinct()
    missing = keys.join(known.toDF("_key"), "_key", "left_anti").withColumn(name, F.lit(True)).checkpoint()
    if missing.count() <= BROADCAST_KEYS:
        missing = F.broadcast(missing)
    return rows.withColumn("_key", key).join(missing, "_key", "left").drop("_key").withColumn(name, F.coalesce(name, F.lit(False)))


def bad_rows(extracts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each extract its unusable rows, all columns kept, with an array ``reasons``.

    missing_key: no patent id (location id for locations); missing_entity: no inventor or
    assignee id; bad_date: a grant date that is none; unknown_patent, unknown_location: a
    reference to nothing. A row can have several reasons. Repeated keys are not among them."""
    patent = F.nullif(strip_text("patent_id"), F.lit(""))
    work_dir(next(iter(extracts.values())).sparkSession)
    patents = extracts["patent_raw"].select(patent.alias("id")).dropna().distinct()
    locations = extracts["location_raw"].select("location_id").dropna().distinct()
    found = {}
    for name, rows in extracts.items():
        reasons = {"missing_key": F.col("location_id").isNull() if name == "location_raw" else patent.isNull()}
        if name == "patent_raw":
            reasons["bad_date"] = F.col("patent_date").isNotNull() & grant_date().isNull()
        elif name != "location_raw":
            rows = _mark_unmatched(rows, patent, patents, "_unknown_patent")
            reasons["unknown_patent"] = F.col("_unknown_patent")
        if name in ("inventor_raw", "assignee_raw"):
            reasons["missing_entity"] = F.col("inventor_id" if name == "inventor_raw" else "assignee_id").isNull()
            if "location_id" in rows.columns:
                rows = _mark_unmatched(rows, F.col("location_id"), locations, "_unknown_location")
                reasons["unknown_location"] = F.col("_unknown_location")
        listed = F.filter(F.array(*[F.when(flag, F.lit(reason)) for reason, flag in reasons.items()]), lambda r: r.isNotNull())
        found[name] = rows.withColumn("reasons", listed).where(F.size("reasons") > 0).drop("_unknown_patent", "_unknown_location")
    return found


def quarantine_raw_rows(spark: SparkSession, source_dir: str, target: str, files: dict[str, str] | None = None) -> DataFrame:
    """Write the unusable rows of each extract of ``source_dir`` to a table of its name
    under ``target`` and return (table_name, reason, row_count). ``_ord`` tells where a row
    stood in its extract. ``files`` gives the paths of extracts under other names."""
    extracts = {name: read_extract(spark, source_dir, name, keep_all=True, files=files) for name in RAW_COLUMNS}
    extracts = {name: rows for name, rows in extracts.items() if rows is not None}
    run = TableStore(spark, target).new_run()
    bad = bad_rows(extracts)
    written = concurrently({name: (lambda name=name: run.write_parquet(name, bad[name])) for name in bad})
    run.commit()
    counts = [
        rows.select(F.lit(name).alias("table_name"), F.explode("reasons").alias("reason"))
        .groupBy("table_name", "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
        for name, rows in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def run_quarantine_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_raw_rows(spark, source_dir, job_folder(spark, "quarantine", source_dir))


def _reason_sql(table: str, reason: str, condition: str, rows: str | None = None) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{reason}' AS reason, count(*) AS row_count "
        f"FROM {rows or table + '_src'} WHERE {condition} HAVING count(*) > 0"
    )


_ID = sql_strip("patent_id")
_PATENT_TABLES = ("patent_raw", "abstract_raw", "inventor_raw", "assignee_raw", "cpc_raw")

QUARANTINE_RAW_ROWS_SQL = CLEAN_TABLES_SQL + " UNION ALL ".join(
    [_reason_sql(t, "missing_key", f"{_ID} IS NULL") for t in _PATENT_TABLES]
    + [_reason_sql("location_raw", "missing_key", "location_id IS NULL")]
    + [_reason_sql("inventor_raw", "missing_entity", "inventor_id IS NULL")]
    + [_reason_sql("assignee_raw", "missing_entity", "assignee_id IS NULL")]
    + [_reason_sql("patent_raw", "bad_date", "patent_date IS NOT NULL AND try_strptime(patent_date, '%Y-%m-%d') IS NULL")]
    + [_reason_sql(t, "unknown_patent", f"{_ID} NOT IN (SELECT patent_id FROM patents)") for t in _PATENT_TABLES[1:]]
    + [
        _reason_sql(
            t,
            "unknown_location",
            "location_id NOT IN (SELECT location_id FROM location_raw_src WHERE location_id IS NOT NULL)",
            f"(SELECT {sql_null_token('location_id')} FROM {t})",
        )
        for t in ("inventor_raw", "assignee_raw")
    ]
)
