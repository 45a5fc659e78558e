"""Inventor and company leaderboards.

Counts are distinct patents per id over the narrow link tables (one row per
distinct patent-inventor or patent-company pair), which hold exactly the pairs
of the bridge rows without its inventor x assignee fan-out. Names are looked up
only for the ids that survive a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.functions import half_up_ratio, round_half_even
from grantlens.operators import (
    dense_rank_of,
    group_ranks,
    histogram,
    ntile_of_position,
    rank_within,
    share_of_total,
    tie_positions,
    tile_by,
    top_k,
    value_ranks,
    with_position,
)
from grantlens.plans.clean import CLEAN_TABLES_SQL
from grantlens.operators.topk import sort_bounded
from grantlens.plans.model import PatentData
from grantlens.schemas import UNKNOWN
from grantlens.sources.fs import work_dir

def _by_count(id_col: str) -> list:
    """Patent count descending, ties by id ascending."""
    return [F.desc("patent_count"), F.asc(id_col)]


def top_inventor_rows(data: PatentData, limit: int = 20) -> DataFrame:
    """The ``limit`` inventors with most distinct patents (ties by id) as
    (inventor_id, name, country, patent_count)."""
    top = top_k(data.with_entity(data.inventor_counts, "inventor_id"), _by_count("inventor_id"), limit)
    names = data.inventors_for(top)
    return names.join(F.broadcast(top), "inventor_id").select(
        "inventor_id", "name", "country", "patent_count"
    )


def top_inventors(data: PatentData, limit: int = 20) -> DataFrame:
    """Top inventors by distinct patents with name and country; no country
    filter, so placeholder countries are ordinary values."""
    return top_inventor_rows(data, limit).transform(sort_bounded, *_by_count("inventor_id")).select(
        "name", "country", "patent_count"
    )


def top_company_rows(data: PatentData, limit: int = 20) -> DataFrame:
    """The ``limit`` company ids with most distinct patents (ties by id) as
    (company_id, name, patent_count)."""
    top = top_k(data.with_entity(data.company_counts, "company_id"), _by_count("company_id"), limit)
    names = data.companies_for(top)
    return names.join(F.broadcast(top), "company_id").select("company_id", "name", "patent_count")


def top_companies(data: PatentData, limit: int = 20) -> DataFrame:
    """Top companies by id; ids sharing a name stay separate rows."""
    return top_company_rows(data, limit).transform(sort_bounded, *_by_count("company_id")).select("name", "patent_count")


def patent_details(data: PatentData, limit: int = 100) -> DataFrame:
    """Bridge rows with both an inventor and a company, joined to patents,
    inventors and companies; newest year first (null years last), then ids.

    Every patent with both kinds of link has a row, so the newest ``limit`` of them
    hold the answer: only their links are combined, and titles and names are looked
    up for the rows that stay.
    """
    newest_first = [F.desc_nulls_last("year"), F.asc("patent_id")]
    linked = data.patents.select("patent_id", "year").join(data.fully_linked_patents, "patent_id", "left_semi")
    work_dir(data.spark)
    # Both choices hold a few rows and are used several times.
    newest = top_k(linked, newest_first, limit).checkpoint()
    order = [*newest_first, F.asc("inventor_id"), F.asc("company_id")]
    top = top_k(data.full_bridge_rows(newest).join(F.broadcast(newest), "patent_id"), order, limit).checkpoint()
    titles = data.patents_for(newest).select("patent_id", "title")
    inventors = data.inventors_for(top).select(
        "inventor_id", F.col("name").alias("inventor_name"), F.col("country").alias("inventor_country")
    )
    companies = data.companies_for(top).select("company_id", F.col("name").alias("company_name"))
    return (
        F.broadcast(top)
        .join(titles, "patent_id")
        .join(inventors, "inventor_id")
        .join(companies, "company_id")
        .transform(sort_bounded, *order)
        .select("patent_id", "title", "year", "inventor_name", "inventor_country", "company_name")
    )


def above_average_inventors(data: PatentData, limit: int = 50) -> DataFrame:
    """Inventors with strictly more patents than the mean over all linked
    inventors, with that mean rounded to 2 decimals (halves away from zero)."""
    counts = data.inventor_counts
    stats = counts.agg(
        F.sum("patent_count").alias("_total"), F.count(F.lit(1)).alias("_inventors")
    )
    # One-row aggregate: comparing count * inventors > total is the exact form
    # of count > mean.
    above = counts.crossJoin(F.broadcast(stats)).where(
        F.col("patent_count") * F.col("_inventors") > F.col("_total")
    )
    top = top_k(data.with_entity(above, "inventor_id"), _by_count("inventor_id"), limit)
    names = data.inventors_for(top)
    return (
        names.join(F.broadcast(top), "inventor_id")
        .transform(sort_bounded, *_by_count("inventor_id"))
        .select(
            "name",
            "country",
            "patent_count",
            half_up_ratio(F.col("_total"), F.col("_inventors"), 2).alias("avg_all_inventors"),
        )
    )


def _placed_inventors(data: PatentData, *columns: str) -> DataFrame:
    """(inventor_id, country, patent_count, *columns) of inventors whose country is
    not exactly 'Unknown'."""
    inventors = data.inventors.where(F.col("country") != UNKNOWN).select("inventor_id", "country", *columns)
    return data.inventor_counts.join(inventors, "inventor_id")


def inventor_rankings_all(data: PatentData) -> DataFrame:
    """Every inventor (country not exactly 'Unknown') with rank in country,
    global dense rank and quartile by patent count."""
    work_dir(data.spark)
    placed = _placed_inventors(data, "name").checkpoint()
    ranked = tile_by(placed, "patent_count", "inventor_id", 4, "quartile")
    ranked = rank_within(ranked, "country", "patent_count", "country_rank")
    ranked = dense_rank_of(ranked, "patent_count", "global_rank")
    return ranked.select(
        "inventor_id",
        "country",
        "name",
        "patent_count",
        "country_rank",
        "global_rank",
        "quartile",
    )


def inventor_rankings(data: PatentData, limit: int = 200) -> DataFrame:
    """The ranked inventors ordered by country, country rank and id, cut to
    ``limit`` rows, so only the alphabetically first countries appear.

    The rows are chosen first; their ranks come from a histogram of patent counts,
    so no other inventor is sorted or named."""
    placed = _placed_inventors(data)
    chosen = top_k(placed, [F.asc("country"), F.desc("patent_count"), F.asc("inventor_id")], limit)
    cells = histogram(placed, "country", "patent_count")
    position = F.col("_above") + F.col("_tie")
    return (
        F.broadcast(chosen)
        .join(group_ranks(cells, "country", "patent_count", "country_rank"), ["country", "patent_count"])
        .join(value_ranks(cells, "patent_count", "global_rank"), "patent_count")
        .join(tie_positions(chosen, placed, "patent_count", "inventor_id", "_tie"), "inventor_id")
        .join(data.inventors_for(chosen).select("inventor_id", "name"), "inventor_id")
        .withColumn("quartile", ntile_of_position(position, F.col("_total"), 4))
        .transform(sort_bounded, "country", "country_rank", "inventor_id")
        .select("country", "name", "patent_count", "country_rank", "global_rank", "quartile")
    )


def top_companies_by_name(data: PatentData, limit: int = 5) -> DataFrame:
    """Distinct patents per company name (exact text), so ids sharing a name
    merge; top ``limit`` names, ties by name."""
    by_name = (
        data.company_links.join(data.companies, "company_id")
        .groupBy("name")
        .agg(F.count_distinct("patent_id").alias("patents"))
    )
    return top_k(by_name, [F.desc("patents"), F.asc("name")], limit)


def inventor_profiles(data: PatentData, n: int = 15, show: int = 12) -> DataFrame:
    """Leaderboard cards: the first ``show`` of the top ``n`` inventors with
    position and the whole part of their percent of the leader, worked out in floating
    point: 29 of 100 are 28.999... percent, shown as 28."""
    top = top_inventor_rows(data, n)
    ranked = with_position(top, _by_count("inventor_id"), "rank")
    # A bounded frame of n rows: the leader is a window maximum over all of it.
    leader = F.max("patent_count").over(Window.partitionBy())
    pct = F.floor(F.col("patent_count") / leader * 100).cast("int")
    return (
        ranked.withColumn("pct_of_leader", pct)
        .where(F.col("rank") <= show)
        .transform(sort_bounded, "rank")
        .select(
            F.col("rank").cast("int").alias("rank"),
            "name",
            "country",
            F.col("patent_count").alias("patents"),
            "pct_of_leader",
        )
    )


def top_inventor_countries(data: PatentData, n: int = 15) -> DataFrame:
    """How many of the top ``n`` inventors come from each country."""
    return (
        top_inventor_rows(data, n)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("count"))
        .transform(sort_bounded, F.desc("count"), F.asc("country"))
    )


def company_shares(data: PatentData, n: int = 15) -> DataFrame:
    """Each top-``n`` company's share of the top-``n`` total, 1 decimal,
    halves to even."""
    top = top_company_rows(data, n)
    return top.transform(sort_bounded, *_by_count("company_id")).select(
        "name",
        F.col("patent_count").alias("patents"),
        round_half_even(share_of_total(F.col("patent_count")), 1).alias("share"),
    )


TOP_INVENTORS_SQL = CLEAN_TABLES_SQL + """
SELECT i.name, i.country, c.patent_count
FROM inventor_counts c JOIN inventors i USING (inventor_id)
ORDER BY c.patent_count DESC, c.inventor_id LIMIT 20
"""

TOP_COMPANIES_SQL = CLEAN_TABLES_SQL + """
SELECT co.name, c.patent_count
FROM company_counts c JOIN companies co USING (company_id)
ORDER BY c.patent_count DESC, c.company_id LIMIT 20
"""

PATENT_DETAILS_SQL = CLEAN_TABLES_SQL + """
SELECT r.patent_id, p.title, p.year, i.name AS inventor_name, i.country AS inventor_country,
       co.name AS company_name
FROM relationships r JOIN patents p USING (patent_id) JOIN inventors i USING (inventor_id)
     JOIN companies co USING (company_id)
WHERE r.inventor_id IS NOT NULL AND r.company_id IS NOT NULL
ORDER BY p.year DESC NULLS LAST, r.patent_id, r.inventor_id, r.company_id LIMIT 100
"""

ABOVE_AVERAGE_INVENTORS_SQL = CLEAN_TABLES_SQL + """,
stats AS (SELECT sum(patent_count) AS total, count(*) AS n FROM inventor_counts)
SELECT i.name, i.country, c.patent_count,
       CAST((200 * stats.total + stats.n) // (2 * stats.n) AS DOUBLE) / 100 AS avg_all_inventors
FROM inventor_counts c JOIN inventors i USING (inventor_id), stats
WHERE c.patent_count * stats.n > stats.total
ORDER BY c.patent_count DESC, c.inventor_id LIMIT 50
"""

_RANKED_SQL = """,
ranked AS (
  SELECT c.inventor_id, i.country, i.name, c.patent_count,
         CAST(rank() OVER (PARTITION BY i.country ORDER BY c.patent_count DESC) AS INTEGER) AS country_rank,
         CAST(dense_rank() OVER (ORDER BY c.patent_count DESC) AS INTEGER) AS global_rank,
         CAST(ntile(4) OVER (ORDER BY c.patent_count DESC, c.inventor_id) AS INTEGER) AS quartile
  FROM inventor_counts c JOIN inventors i USING (inventor_id)
  WHERE i.country <> 'Unknown')
"""

INVENTOR_RANKINGS_SQL = CLEAN_TABLES_SQL + _RANKED_SQL + """
SELECT country, name, patent_count, country_rank, global_rank, quartile
FROM ranked ORDER BY country, country_rank, inventor_id LIMIT 200
"""

INVENTOR_RANKINGS_ALL_SQL = CLEAN_TABLES_SQL + _RANKED_SQL + """
SELECT inventor_id, country, name, patent_count, country_rank, global_rank, quartile FROM ranked
"""

TOP_COMPANIES_BY_NAME_SQL = CLEAN_TABLES_SQL + """
SELECT co.name, count(DISTINCT l.patent_id) AS patents
FROM company_links l JOIN companies co USING (company_id)
GROUP BY co.name ORDER BY patents DESC, co.name LIMIT 5
"""

_TOP15_SQL = """,
top15 AS (
  SELECT c.inventor_id, i.name, i.country, c.patent_count,
         row_number() OVER (ORDER BY c.patent_count DESC, c.inventor_id) AS pos
  FROM inventor_counts c JOIN inventors i USING (inventor_id)
  ORDER BY c.patent_count DESC, c.inventor_id LIMIT 15)
"""

INVENTOR_PROFILES_SQL = CLEAN_TABLES_SQL + _TOP15_SQL + """
SELECT CAST(pos AS INTEGER) AS rank, name, country, patent_count AS patents,
       CAST(floor(patent_count / max(patent_count) OVER () * 100) AS INTEGER) AS pct_of_leader
FROM top15 QUALIFY pos <= 12 ORDER BY pos
"""

TOP_INVENTOR_COUNTRIES_SQL = CLEAN_TABLES_SQL + _TOP15_SQL + """
SELECT country, count(*) AS count FROM top15 GROUP BY country ORDER BY count DESC, country
"""

COMPANY_SHARES_SQL = CLEAN_TABLES_SQL + """,
top15 AS (
  SELECT co.name, c.patent_count, c.company_id FROM company_counts c JOIN companies co USING (company_id)
  ORDER BY c.patent_count DESC, c.company_id LIMIT 15)
SELECT name, patent_count AS patents,
       round_even(patent_count / sum(patent_count) OVER () * 100 * 10, 0) / 10 AS share
FROM top15 ORDER BY patent_count DESC, company_id
"""


# Entry points taking (spark, source folder) -----------------------------


def run_top_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_inventors(PatentData.read(spark, source_dir))


def run_top_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_companies(PatentData.read(spark, source_dir))


def run_patent_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return patent_details(PatentData.read(spark, source_dir))


def run_above_average_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    return above_average_inventors(PatentData.read(spark, source_dir))


def run_inventor_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventor_rankings(PatentData.read(spark, source_dir))


def run_inventor_rankings_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventor_rankings_all(PatentData.read(spark, source_dir))


def run_top_companies_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_companies_by_name(PatentData.read(spark, source_dir))


def run_inventor_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventor_profiles(PatentData.read(spark, source_dir))


def run_top_inventor_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_inventor_countries(PatentData.read(spark, source_dir))


def run_company_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_shares(PatentData.read(spark, source_dir))
