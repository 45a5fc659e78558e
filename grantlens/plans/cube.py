"""Headline counts for every combination of the dashboard's filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans.clean import CLEAN_TABLES_SQL
from grantlens.plans.international import patent_countries
from grantlens.plans.model import PatentData
from grantlens.schemas import UNKNOWN
from grantlens.sources.fs import work_dir

FILTERS = ("year", "country", "category")
MEASURES = ("patents", "inventors", "companies")
_OF_COUNTRIES = [["year", "country", "category"], ["year", "country"], ["country", "category"], ["country"]]
_OF_ALL = [["year", "category"], ["year"], ["category"], []]


def _count(rows: DataFrame, sets: list[list[str]], measure: str, value: str | None) -> DataFrame:
    """(*FILTERS, measure): rows, or distinct ``value``s, for each grouping set. Rows that
    lack a value are left out of the sets that ask for it."""
    columns = sorted({c for s in sets for c in s})
    number = F.count(F.lit(1)) if value is None else F.count_distinct(value)
    grouped = rows.groupingSets(sets, *columns).agg(number.alias(measure), *[F.grouping(c).alias(f"_{c}") for c in columns])
    for c in columns:
        grouped = grouped.where(F.col(c).isNotNull() | (F.col(f"_{c}") == 1))
    missing = {c: F.lit(None).cast("string") for c in FILTERS if c not in columns}
    return grouped.withColumns(missing).select(*FILTERS, measure) if missing else grouped.select(*FILTERS, measure)


def dashboard_cube(data: PatentData) -> DataFrame:
    """(year, country, category, patents, inventors, companies) for every combination that a
    patent matches; null means no restriction. A patent counts in each country of its
    inventors, and inventors count only in their own.

    Patents and their countries are distinct beforehand, so patents are plain counts, and
    only people and companies need distinct ones, which tasks reduce before the shuffle."""
    work_dir(data.spark)
    patents = data.patents.select("patent_id", "year").join(data.categories.select("patent_id", "category"), "patent_id", "left").checkpoint()
    placed = patents.join(patent_countries(data).distinct(), "patent_id").checkpoint()
    people = data.inventor_links.join(patents, "patent_id").join(data.inventors.select("inventor_id", "country"), "inventor_id")
    known = people.where(~F.col("country").isin(UNKNOWN, UNKNOWN.upper()))
    parts = [
        _count(placed, _OF_COUNTRIES, "patents", None),
        _count(patents, _OF_ALL, "patents", None),
        _count(known, _OF_COUNTRIES, "inventors", "inventor_id"),
        _count(people, _OF_ALL, "inventors", "inventor_id"),
        _count(placed.join(data.company_links, "patent_id"), _OF_COUNTRIES, "companies", "company_id"),
        _count(patents.join(data.company_links, "patent_id"), _OF_ALL, "companies", "company_id"),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES]
    return every.groupBy(*FILTERS).agg(*sums).where("patents > 0")


def run_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard_cube(PatentData.read(spark, source_dir))


DASHBOARD_CUBE_SQL = CLEAN_TABLES_SQL + """,
patent_values AS (
  SELECT DISTINCT p.patent_id, p.year, c.category, i.country
  FROM patents p LEFT JOIN categories c USING (patent_id)
  LEFT JOIN (SELECT l.patent_id, i.country FROM inventor_links l JOIN inventors i USING (inventor_id)
             WHERE i.country NOT IN ('Unknown', 'UNKNOWN')) i ON i.patent_id = p.patent_id),
asked AS (
  SELECT DISTINCT patent_id, CASE WHEN by_year THEN year END AS year, CASE WHEN by_country THEN country END AS country,
         CASE WHEN by_category THEN category END AS category
  FROM patent_values, (VALUES (true), (false)) a(by_year), (VALUES (true), (false)) b(by_country),
       (VALUES (true), (false)) c(by_category)
  WHERE (year IS NOT NULL OR NOT by_year) AND (country IS NOT NULL OR NOT by_country)
    AND (category IS NOT NULL OR NOT by_category))
SELECT q.year, q.country, q.category, count(DISTINCT q.patent_id) AS patents,
       count(DISTINCT l.inventor_id) FILTER (WHERE q.country IS NULL OR i.country = q.country) AS inventors,
       count(DISTINCT c.company_id) AS companies
FROM asked q LEFT JOIN inventor_links l ON l.patent_id = q.patent_id LEFT JOIN inventors i ON i.inventor_id = l.inventor_id
LEFT JOIN company_links c ON c.patent_id = q.patent_id
GROUP BY q.year, q.country, q.category
"""
