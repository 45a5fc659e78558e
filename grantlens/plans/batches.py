"""Incremental loads: weekly grant batches and link extract batches applied
as insert-only merges with one commit per batch.

A run merges what the tables do not hold yet, so applying a batch again is a
no-op, a stopped load resumes where it stopped, and rows that arrive later are
picked up by the next run. Merged tables are the union of the committed parts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import global_position, keep_first
from grantlens.plans import clean
from grantlens.plans.model import PatentData
from grantlens.schemas import COMPANIES, INVENTORS, ORDER_COL, PATENTS
from grantlens.sources.fs import work_dir
from grantlens.sources.tables import AppendLog

# Grant dates are weekly, so this many batches span about ten years.
WEEKLY_BATCHES_PER_COMMIT = 520


def grant_batch_keys(patent_raw: DataFrame) -> list[str | None]:
    """Batch keys in apply order: distinct raw grant-date texts ascending, the
    null date last. One key per grant date, a list bounded by the calendar."""
    keys = [r[0] for r in patent_raw.select("patent_date").distinct().collect()]
    return sorted(k for k in keys if k is not None) + ([None] if None in keys else [])


def new_grants(log: AppendLog, patent_raw: DataFrame, order: Column) -> DataFrame:
    """The first row by ``order`` of every stripped id that the log's patents lack,
    fixed by a checkpoint so that all parts of a commit agree."""
    work_dir(log.spark)
    rows = patent_raw.select(
        F.col("patent_id").alias("raw_id"),
        clean.stripped_patent_id("patent_id").alias("patent_id"),
        "patent_type",
        "patent_date",
        "patent_title",
        order.alias("_merge_ord"),
    ).where(F.col("patent_id").isNotNull())
    first = keep_first(rows, ["patent_id"], ["raw_id", "patent_type", "patent_date", "patent_title"], "_merge_ord")
    present = log.read("patents", PATENTS).select("patent_id")
    return first.join(present, "patent_id", "left_anti").checkpoint()


def with_abstracts(grants: DataFrame, abstract_raw: DataFrame) -> DataFrame:
    """Clean patents of new grants; only their abstracts are reduced to first rows."""
    own = abstract_raw.join(grants.select(F.col("raw_id").alias("patent_id")), "patent_id", "left_semi")
    abstracts = clean.first_abstracts(own).withColumnRenamed("patent_id", "raw_id")
    return clean.finish_patents(grants.join(abstracts, "raw_id", "left"))


def merge_grant_batches(
    log: AppendLog,
    patent_raw: DataFrame,
    abstract_raw: DataFrame,
    keys: list[str | None],
    label: str,
) -> None:
    """Insert-only merge of the grant batches ``keys`` (consecutive in apply
    order) into the patents log: within them the first row per stripped id by
    (batch order, file order) is kept, and ids already present keep their row."""
    dated = [k for k in keys if k is not None]
    in_batches = F.lit(False)
    if dated:
        in_batches = F.col("patent_date").between(dated[0], dated[-1])
    if None in keys:
        in_batches = in_batches | F.col("patent_date").isNull()
    order = F.struct(F.col("patent_date").isNull(), F.col("patent_date"), F.col(ORDER_COL))
    new = new_grants(log, patent_raw.where(in_batches), order)
    log.append(label, {"patents": with_abstracts(new, abstract_raw)}, meta={"batches": len(keys)})


def merge_weekly_grants(
    spark: SparkSession,
    source_dir: str,
    target: str,
    batches_per_commit: int = WEEKLY_BATCHES_PER_COMMIT,
) -> DataFrame:
    """Apply grant-date batches in order as insert-only merges into a patents
    table; returns the table. ``batches_per_commit`` weekly batches are merged
    by one job (a backlog replay); 1 merges week by week."""
    data = PatentData.read(spark, source_dir)
    raw, abstracts = data.raw("patent_raw"), data.raw("abstract_raw")
    log = AppendLog(spark, f"{target}/grants")
    present = log.read("patents", PATENTS).select("patent_id")
    own_id = clean.stripped_patent_id("patent_id").alias("patent_id")
    absent = raw.select(own_id, "patent_date").where("patent_id IS NOT NULL").join(present, "patent_id", "left_anti")
    keys = grant_batch_keys(absent)
    dated = [k for k in keys if k is not None]
    chunks = [dated[i : i + batches_per_commit] for i in range(0, len(dated), batches_per_commit)]
    done = len(log.applied())
    for number, chunk in enumerate([*chunks, *([[None]] if None in keys else [])], done):
        merge_grant_batches(log, raw, abstracts, chunk, f"{number:08d}")
    return log.read("patents", PATENTS)


# Link batches -----------------------------------------------------------------

_INV_PAIRS = "raw_id string, inventor_id string"
_ASG_PAIRS = "raw_id string, company_id string"
_MATCHED = "raw_id string, inventor_id string, company_id string"


def position_batches(df: DataFrame, batches: int) -> DataFrame:
    """Add ``_batch`` = floor(batches * p / N) for 0-based file position p of
    N rows, numbering positions without a single-task window."""
    positioned = global_position(df, [F.asc(ORDER_COL)], "_pos")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return positioned.crossJoin(F.broadcast(total)).withColumn(
        "_batch", F.floor((F.col("_pos") - 1) * batches / F.col("_n")).cast("int")
    ).drop("_pos", "_n")


def _null_safe_anti(new: DataFrame, old: DataFrame, cols: list[str]) -> DataFrame:
    cond = [new[c].eqNullSafe(old[c]) for c in cols]
    return new.join(old, cond, "left_anti")


def new_links(log: AppendLog, inventor_pairs: DataFrame, assignee_pairs: DataFrame) -> dict[str, DataFrame]:
    """The pairs the log lacks, and the bridge rows they create against every pair
    seen so far. New pairs are found once and fixed by a checkpoint."""
    work_dir(log.spark)
    inv_old = log.read("inventor_pairs", _INV_PAIRS)
    asg_old = log.read("assignee_pairs", _ASG_PAIRS)
    inv_new = _null_safe_anti(inventor_pairs, inv_old, ["raw_id", "inventor_id"]).checkpoint()
    asg_new = _null_safe_anti(assignee_pairs, asg_old, ["raw_id", "company_id"]).checkpoint()
    matched = inv_new.join(asg_old.unionByName(asg_new), "raw_id").unionByName(inv_old.join(asg_new, "raw_id"))
    return {
        "inventor_pairs": inv_new,
        "assignee_pairs": asg_new,
        "matched": matched.select("raw_id", "inventor_id", "company_id"),
    }


def apply_link_batch(
    log: AppendLog,
    inventor_rows: DataFrame,
    assignee_rows: DataFrame,
    location_raw: DataFrame,
    label: str,
) -> None:
    """Apply one batch of inventor and assignee rows: insert new inventors and
    companies (an id already present keeps its row), and add the bridge rows
    the new pairs create against every pair seen so far."""
    if log.is_applied(label):
        return
    inventors_old = log.read("inventors", INVENTORS).select("inventor_id")
    companies_old = log.read("companies", COMPANIES).select("company_id")
    new_inventors = clean.clean_inventors(inventor_rows, location_raw).join(inventors_old, "inventor_id", "left_anti")
    new_companies = clean.clean_companies(assignee_rows).join(companies_old, "company_id", "left_anti")
    links = new_links(log, clean.inventor_pairs(inventor_rows), clean.assignee_pairs(assignee_rows))
    log.append(label, {"inventors": new_inventors, "companies": new_companies, **links})


def merged_bridge(log: AppendLog) -> DataFrame:
    """The bridge from the committed batches: matched rows plus one null-side
    row per pair whose raw patent id has no pair on the other side."""
    inv = log.read("inventor_pairs", _INV_PAIRS)
    asg = log.read("assignee_pairs", _ASG_PAIRS)
    matched = log.read("matched", _MATCHED)
    only_inv = inv.join(asg.select("raw_id"), "raw_id", "left_anti").withColumn(
        "company_id", F.lit(None).cast("string")
    )
    only_asg = asg.join(inv.select("raw_id"), "raw_id", "left_anti").withColumn(
        "inventor_id", F.lit(None).cast("string")
    )
    rows = matched.unionByName(only_inv).unionByName(only_asg)
    return rows.select(clean.stripped_patent_id().alias("patent_id"), "inventor_id", "company_id")


def _content_key(*frames: DataFrame) -> str:
    """A short text that changes with the rows of the frames."""
    found = [df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first() for df in frames]
    return "-".join(f"{n:x}.{(digest or 0) & 0xFFFFFFFFFFFFFFFF:x}" for n, digest in found)


def _stored_batches(df: DataFrame, batches: int) -> DataFrame:
    """``position_batches`` in a new folder with a part for each batch, so that applying a
    batch reads its own rows only."""
    path = f"{work_dir(df.sparkSession)}/batches-{uuid.uuid4().hex}"
    rows = position_batches(df, batches)
    rows.write.partitionBy("_batch").parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def merge_link_batches(spark: SparkSession, source_dir: str, target: str, batches: int = 10) -> DataFrame:
    """Apply inventor and assignee extracts in ``batches`` position batches
    (batch k of both before batch k+1); returns the bridge afterwards.

    Batches are labelled by the extracts' content: a run over the same extracts
    skips what is applied, and a run over changed ones adds what is new in them."""
    data = PatentData.read(spark, source_dir)
    content = _content_key(data.raw("inventor_raw"), data.raw("assignee_raw"))
    log = AppendLog(spark, f"{target}/links")
    labels = [f"{content}-{batches}-{k:06d}" for k in range(batches)]
    waiting = [k for k in range(batches) if not log.is_applied(labels[k])]
    if waiting:
        inv, asg = (_stored_batches(data.raw(name), batches) for name in ("inventor_raw", "assignee_raw"))
        locations = data.raw("location_raw").where(F.col("location_id").isNotNull())
        locations = keep_first(locations, ["location_id"], ["disambig_country"]).checkpoint()
    for k in waiting:
        own = [rows.where(F.col("_batch") == k).drop("_batch") for rows in (inv, asg)]
        apply_link_batch(log, *own, locations, labels[k])
    return merged_bridge(log)


def run_merge_weekly_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    from grantlens.plans.jobs import job_folder

    return merge_weekly_grants(spark, source_dir, job_folder(spark, "weekly_grants", source_dir))


def run_merge_link_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    from grantlens.plans.jobs import job_folder

    return merge_link_batches(spark, source_dir, job_folder(spark, "link_batches", source_dir))


# Reference SQL (DuckDB dialect): the state after all batches.

MERGE_WEEKLY_GRANTS_SQL = clean.CLEAN_TABLES_SQL + """,
grant_first AS (
  SELECT * FROM (
    SELECT nullif(trim(patent_id, {ws}), '') AS pid, patent_id AS raw_id, patent_type, patent_date, patent_title,
           row_number() OVER (PARTITION BY nullif(trim(patent_id, {ws}), '')
                              ORDER BY patent_date IS NULL, patent_date, _ord) AS rn
    FROM patent_raw_src WHERE nullif(trim(patent_id, {ws}), '') IS NOT NULL) WHERE rn = 1)
SELECT g.pid AS patent_id,
       nullif(trim(coalesce(g.patent_title, 'Unknown'), {ws}), '') AS title,
       nullif(trim(a.patent_abstract, {ws}), '') AS abstract,
       CAST(try_strptime(g.patent_date, '%Y-%m-%d') AS DATE) AS filing_date,
       CAST(year(CAST(try_strptime(g.patent_date, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
       g.patent_type AS type
FROM grant_first g LEFT JOIN abstract_first a ON g.raw_id = a.raw_id
""".replace("{ws}", clean._SQL_WS)

MERGE_LINK_BATCHES_SQL = clean.CLEAN_TABLES_SQL + " SELECT * FROM relationships"
