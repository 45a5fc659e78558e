"""Companies by owner: ids whose names differ only in writing, and who moves between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.plans.clean import CLEAN_TABLES_SQL, clean_companies, sql_strip, stripped_patent_id
from grantlens.plans.model import PatentData
from grantlens.schemas import UNKNOWN
from grantlens.sources.fs import work_dir


def company_owners(data: PatentData) -> DataFrame:
    """(company_id, name, owner_id, owner_name) of every company.

    Organisations are one owner when their names are equal in lower case and without
    anything but letters, combining marks and decimal digits; the smallest of their ids
    stands for them. People, 'Unknown' and names without such characters stay by
    themselves. Needs the raw extracts, which tell organisations from people."""
    companies = clean_companies(data.raw("assignee_raw"), keep_kind=True)
    letters = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{M}\p{Nd}]", "")
    named = companies.withColumn(
        "_key", F.when(F.col("is_organisation") & (F.col("name") != UNKNOWN) & (letters != ""), letters)
    )
    first = named.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min(F.struct("company_id", "name")).alias("_first"))
    return named.join(first, "_key", "left").select(
        "company_id",
        "name",
        F.coalesce("_first.company_id", "company_id").alias("owner_id"),
        F.coalesce("_first.name", "name").alias("owner_name"),
    )


def owned_patents(data: PatentData, owners: DataFrame) -> DataFrame:
    """(owner_id, patent_id), once for each of the owner's companies on the patent."""
    held = data.raw("assignee_raw").select(F.col("assignee_id").alias("company_id"), stripped_patent_id("patent_id").alias("patent_id"))
    # Distinct before the join, so an id with many rows meets its owner once a patent.
    return held.dropna().distinct().join(owners.select("company_id", "owner_id"), "company_id").select("owner_id", "patent_id")


def unify_company_owners(data: PatentData) -> DataFrame:
    """(company_id, name, owner_id, owner_name, owner_patents): every company with its
    owner and the owner's distinct patents over all of its ids."""
    work_dir(data.spark)
    owners = company_owners(data).checkpoint()
    patents = owned_patents(data, owners).groupBy("owner_id").agg(F.count_distinct("patent_id").alias("owner_patents"))
    return owners.join(patents, "owner_id", "left").select(
        "company_id", "name", "owner_id", "owner_name", F.coalesce("owner_patents", F.lit(0)).cast("long").alias("owner_patents")
    )


def inventor_moves(data: PatentData) -> DataFrame:
    """(from_owner, to_owner, year, from_name, to_name, inventors): inventors whose patents of
    one date and of their next date have no owner in common. They move from every owner of
    the earlier date to every owner of the later one, in its year."""
    work_dir(data.spark)
    owners = company_owners(data).checkpoint()
    owned = data.company_links.join(owners.select("company_id", "owner_id"), "company_id").select("patent_id", "owner_id").distinct()
    dated = data.patents.where(F.col("filing_date").isNotNull()).select("patent_id", "filing_date")
    held = owned.join(dated, "patent_id").groupBy("patent_id", "filing_date").agg(F.collect_set("owner_id").alias("owners"))
    links = data.inventor_links.join(held, "patent_id").select("inventor_id", "filing_date", F.explode("owners").alias("owner"))
    days = links.groupBy("inventor_id", "filing_date").agg(F.collect_set("owner").alias("owners"))
    before = F.lag("owners").over(Window.partitionBy("inventor_id").orderBy("filing_date"))
    moved = days.withColumn("before", before).where(F.col("before").isNotNull() & ~F.arrays_overlap("before", "owners"))
    moves = moved.select("inventor_id", F.year("filing_date").alias("year"), F.explode("before").alias("from_owner"), "owners")
    moves = moves.select("inventor_id", "year", "from_owner", F.explode("owners").alias("to_owner"))
    counts = moves.groupBy("from_owner", "to_owner", "year").agg(F.count_distinct("inventor_id").alias("inventors"))
    names = owners.select("owner_id", "owner_name").distinct()
    for side in ("from", "to"):
        counts = counts.join(names.select(F.col("owner_id").alias(f"{side}_owner"), F.col("owner_name").alias(f"{side}_name")), f"{side}_owner")
    return counts.select("from_owner", "to_owner", "year", "from_name", "to_name", "inventors")


def run_unify_company_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    return unify_company_owners(PatentData.read(spark, source_dir))


def run_inventor_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventor_moves(PatentData.read(spark, source_dir))


OWNERS_SQL = f""",
named AS (
  SELECT c.company_id, c.name,
         CASE WHEN {sql_strip("a.disambig_assignee_organization")} IS NOT NULL AND c.name <> 'Unknown'
              THEN nullif(regexp_replace(lower(c.name), '[^\\p{{L}}\\p{{M}}\\p{{Nd}}]', '', 'g'), '') END AS match_key
  FROM companies c JOIN assignee_first a ON a.assignee_id = c.company_id),
owners AS (
  SELECT company_id, name,
         CASE WHEN match_key IS NULL THEN company_id ELSE min(company_id) OVER (PARTITION BY match_key) END AS owner_id
  FROM named),
owner_names AS (SELECT company_id AS owner_id, name AS owner_name FROM companies)
"""

UNIFY_COMPANY_OWNERS_SQL = CLEAN_TABLES_SQL + OWNERS_SQL + f""",
held AS (
  SELECT o.owner_id, count(DISTINCT {sql_strip("a.patent_id")}) AS owner_patents
  FROM assignee_raw_src a JOIN owners o ON o.company_id = a.assignee_id GROUP BY o.owner_id)
SELECT company_id, name, owner_id, owner_name, coalesce(owner_patents, 0) AS owner_patents
FROM owners JOIN owner_names USING (owner_id) LEFT JOIN held USING (owner_id)
"""

INVENTOR_MOVES_SQL = CLEAN_TABLES_SQL + OWNERS_SQL + """,
days AS (
  SELECT l.inventor_id, p.filing_date, list(DISTINCT o.owner_id) AS owned
  FROM inventor_links l JOIN patents p USING (patent_id) JOIN company_links c USING (patent_id)
  JOIN owners o USING (company_id) WHERE p.filing_date IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, lag(owned) OVER (PARTITION BY inventor_id ORDER BY filing_date) AS earlier FROM days),
moved AS (
  SELECT inventor_id, year(filing_date) AS year, unnest(earlier) AS from_owner, owned FROM steps
  WHERE earlier IS NOT NULL AND NOT list_has_any(earlier, owned)),
pairs AS (SELECT inventor_id, year, from_owner, unnest(owned) AS to_owner FROM moved)
SELECT from_owner, to_owner, year, a.owner_name AS from_name, b.owner_name AS to_name,
       count(DISTINCT inventor_id) AS inventors
FROM pairs JOIN owner_names a ON a.owner_id = from_owner JOIN owner_names b ON b.owner_id = to_owner GROUP BY ALL
"""
