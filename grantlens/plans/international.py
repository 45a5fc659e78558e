"""Countries that work together, exchange inventors or specialise in a technology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions import strip_text
from grantlens.operators.sets import value_pairs, with_margins
from grantlens.plans import clean
from grantlens.plans.clean import CLEAN_TABLES_SQL, sql_strip
from grantlens.plans.model import PatentData
from grantlens.schemas import UNKNOWN


def patent_countries(data: PatentData) -> DataFrame:
    """(patent_id, country) of all inventor links with a known country; repeats stay."""
    known = data.inventors.select("inventor_id", "country").where(~F.col("country").isin(UNKNOWN, UNKNOWN.upper()))
    return data.inventor_links.join(known, "inventor_id").select("patent_id", "country")


def country_collaboration(data: PatentData) -> DataFrame:
    """(year, country_a, country_b, patents): patents whose inventors come from both
    countries, by grant year. Patents with three countries count in three pairs."""
    pairs = value_pairs(patent_countries(data), ["patent_id"], "country", ("country_a", "country_b"))
    dated = data.patents.where(F.col("year").isNotNull()).select("patent_id", "year")
    return (
        pairs.join(dated, "patent_id")
        .groupBy("year", "country_a", "country_b")
        .agg(F.count(F.lit(1)).alias("patents"))
    )


def inventor_mobility(data: PatentData) -> DataFrame:
    """(country_a, country_b, inventors): inventors whose patents place them in both
    countries. Every inventor row counts, not only the first, so this needs the raw
    extracts. Rows without a patent, a place or a country are ignored."""
    placed = data.raw_extended("inventor_raw", ("location_id",)).where(
        F.col("patent_id").isNotNull() & F.col("inventor_id").isNotNull() & F.col("location_id").isNotNull()
    )
    country = F.upper(strip_text("disambig_country"))
    countries = clean.first_locations(data.raw("location_raw")).select("location_id", country.alias("country"))
    # Inventors mostly stay in one place, so distinct pairs are few, also for a place
    # that holds a large share of all rows.
    places = placed.select("inventor_id", "location_id").distinct()
    located = places.join(countries.where(F.col("country") != ""), "location_id")
    pairs = value_pairs(located, ["inventor_id"], "country", ("country_a", "country_b"))
    return pairs.groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("inventors"))


def country_specialisation(data: PatentData) -> DataFrame:
    """(country, category, patents, share_pct, specialisation): how a country's patents
    spread over technology categories. ``specialisation`` is a category's share in the
    country over its share in the world; above 1 the country is more active than others."""
    placed = patent_countries(data).distinct()
    cells = (
        placed.join(data.categories.select("patent_id", "category"), "patent_id")
        .groupBy("country", "category")
        .agg(F.count(F.lit(1)).alias("patents"))
    )
    share = F.col("patents") / F.col("_row")
    return with_margins(cells, "country", "category", "patents").select(
        "country",
        "category",
        "patents",
        (F.col("patents") * 100 / F.col("_row")).alias("share_pct"),
        (share / (F.col("_column") / F.col("_all"))).alias("specialisation"),
    )


def run_country_collaboration(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_collaboration(PatentData.read(spark, source_dir))


def run_inventor_mobility(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventor_mobility(PatentData.read(spark, source_dir))


def run_country_specialisation(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_specialisation(PatentData.read(spark, source_dir))


_PATENT_COUNTRIES = """,
patent_countries AS (
  SELECT DISTINCT l.patent_id, i.country FROM inventor_links l JOIN inventors i USING (inventor_id)
  WHERE i.country NOT IN ('Unknown', 'UNKNOWN'))
"""

COUNTRY_COLLABORATION_SQL = CLEAN_TABLES_SQL + _PATENT_COUNTRIES + """
SELECT p.year, a.country AS country_a, b.country AS country_b, count(*) AS patents
FROM patent_countries a JOIN patent_countries b ON a.patent_id = b.patent_id AND a.country < b.country
JOIN patents p ON p.patent_id = a.patent_id
WHERE p.year IS NOT NULL GROUP BY ALL
"""

INVENTOR_MOBILITY_SQL = CLEAN_TABLES_SQL + f""",
placed AS (
  SELECT DISTINCT i.inventor_id, upper({sql_strip("l.disambig_country")}) AS country
  FROM inventor_raw_src i JOIN location_first l USING (location_id)
  WHERE i.patent_id IS NOT NULL AND i.inventor_id IS NOT NULL AND {sql_strip("l.disambig_country")} IS NOT NULL)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS inventors
FROM placed a JOIN placed b ON a.inventor_id = b.inventor_id AND a.country < b.country GROUP BY ALL
"""

COUNTRY_SPECIALISATION_SQL = CLEAN_TABLES_SQL + _PATENT_COUNTRIES + """,
cells AS (
  SELECT country, category, count(*) AS patents FROM patent_countries JOIN categories USING (patent_id) GROUP BY ALL)
SELECT country, category, patents, 100 * patents / sum(patents) OVER (PARTITION BY country) AS share_pct,
       (patents / sum(patents) OVER (PARTITION BY country))
         / (sum(patents) OVER (PARTITION BY category) / sum(patents) OVER ()) AS specialisation
FROM cells
"""
