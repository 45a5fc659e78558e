"""Technology-category analyses over the primary classification.

Categories come from the primary CPC code of each patent, or from the grant
type when no CPC extract exists (``PatentData.categories`` picks the branch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions import round_half_even, shorten_label, signed_percent_label
from grantlens.operators import keep_top_groups, share_of_total, top_k_per_group
from grantlens.plans.clean import CLEAN_TABLES_SQL
from grantlens.operators.topk import sort_bounded
from grantlens.plans.model import PatentData


def category_breakdown(data: PatentData, categories: DataFrame | None = None) -> DataFrame:
    """Classified patents per (section, category) with share of all rows that
    have a section, 2 decimals, halves to even. Not joined to patents."""
    cats = data.categories if categories is None else categories
    counts = (
        cats.where(F.col("section").isNotNull())
        .groupBy("section", "category")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )
    # One row per distinct (section, category): a small frame.
    return counts.select(
        "section",
        "category",
        "patent_count",
        round_half_even(share_of_total(F.col("patent_count")), 2).alias("share_pct"),
    ).transform(sort_bounded, F.desc("patent_count"), F.asc("section"))


def _dated_categories(data: PatentData, categories: DataFrame | None, y0: int, y1: int) -> DataFrame:
    cats = data.categories if categories is None else categories
    years = data.patents.where(F.col("year").between(y0, y1)).select("patent_id", "year")
    return cats.select("patent_id", "category").join(years, "patent_id")


def category_trends(
    data: PatentData,
    categories: DataFrame | None = None,
    y0: int = 1990,
    y1: int = 2025,
    top: int = 6,
) -> DataFrame:
    """Patents per year for the ``top`` categories with most rows in [y0, y1]."""
    per_year = (
        _dated_categories(data, categories, y0, y1)
        .groupBy("year", "category")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )
    # Choosing on the (year, category) aggregate keeps the choice off the
    # patent-level rows.
    kept, _ = keep_top_groups(per_year, "category", top, F.col("patent_count"))
    return kept.select(F.col("year").cast("int").alias("year"), "category", "patent_count").transform(sort_bounded, 
        "year", "category"
    )


def _company_category_rows(data: PatentData, categories: DataFrame | None) -> DataFrame:
    cats = data.categories if categories is None else categories
    return data.company_rows.join(cats.select("patent_id", "category"), "patent_id")


def top_companies_by_category(
    data: PatentData,
    categories: DataFrame | None = None,
    top_categories: int = 5,
    per_category: int = 4,
) -> DataFrame:
    """Leading company names in the largest categories, counting bridge rows
    (a patent counts once per inventor pair it has).

    Bridge rows are never materialised: each assignee pair carries the number
    of bridge rows it stands for, and the counts are sums of those weights.
    """
    rows = _company_category_rows(data, categories)
    per_company = rows.groupBy("category", "company_id").agg(F.sum("rows").alias("rows"))
    kept, _ = keep_top_groups(per_company, "category", top_categories, F.col("rows"))
    named = kept.join(data.companies, "company_id").where(F.col("name").isNotNull())
    per_name = named.groupBy("category", "name").agg(F.sum("rows").cast("long").alias("patents"))
    best = top_k_per_group(per_name, ["category"], [F.desc("patents"), F.asc("name")], per_category)
    return best.transform(sort_bounded, F.asc("category"), F.desc("patents"), F.asc("name"))


def category_companies_distinct(
    data: PatentData,
    categories: DataFrame | None = None,
    top_categories: int = 5,
    per_category: int = 4,
) -> DataFrame:
    """As ``top_companies_by_category`` but counting each patent once."""
    cats = data.categories if categories is None else categories
    links = data.company_links.join(cats.select("patent_id", "category"), "patent_id")
    per_cat = links.groupBy("category").agg(F.count_distinct("patent_id").alias("_patents"))
    chosen = per_cat.orderBy(F.desc("_patents"), F.asc("category")).limit(top_categories)
    kept = links.join(F.broadcast(chosen.select("category")), "category", "left_semi")
    named = kept.join(data.companies, "company_id").where(F.col("name").isNotNull())
    per_name = named.groupBy("category", "name").agg(F.count_distinct("patent_id").alias("patents"))
    best = top_k_per_group(per_name, ["category"], [F.desc("patents"), F.asc("name")], per_category)
    return best.transform(sort_bounded, F.asc("category"), F.desc("patents"), F.asc("name"))


def category_growth(
    data: PatentData,
    categories: DataFrame | None = None,
    early: tuple[int, int] = (2010, 2016),
    recent: tuple[int, int] = (2017, 2025),
) -> DataFrame:
    """Rows per category in an early and a recent period and the growth from
    one to the other (a zero baseline counts as 1), 1 decimal, halves to even."""
    dated = _dated_categories(data, categories, early[0], recent[1])
    counts = dated.groupBy("category").agg(
        F.count_if(F.col("year") <= early[1]).cast("long").alias("early_2010_2016"),
        F.count_if(F.col("year") >= recent[0]).cast("long").alias("recent_2017_2025"),
    )
    base = F.when(F.col("early_2010_2016") == 0, F.lit(1)).otherwise(F.col("early_2010_2016"))
    growth = (F.col("recent_2017_2025") - F.col("early_2010_2016")) / base * 100
    return counts.select(
        "category", "early_2010_2016", "recent_2017_2025", round_half_even(growth, 1).alias("growth_pct")
    ).transform(sort_bounded, F.desc("growth_pct"), F.asc("category"))


def growth_labels(data: PatentData, categories: DataFrame | None = None) -> DataFrame:
    """Category growth with a signed percent label and an up/down arrow (zero
    counts as down)."""
    growth = category_growth(data, categories)
    return growth.select(
        "category",
        "growth_pct",
        signed_percent_label(F.col("growth_pct")).alias("label"),
        F.when(F.col("growth_pct") > 0, F.lit("▲")).otherwise(F.lit("▼")).alias("arrow"),
    )


def shortened_company_labels(data: PatentData, categories: DataFrame | None = None, width: int = 18) -> DataFrame:
    """Category leaders with a chart label of at most ``width`` characters plus
    an ellipsis."""
    leaders = top_companies_by_category(data, categories)
    return leaders.select("category", "name", "patents", shorten_label(F.col("name"), width).alias("label"))


CATEGORY_BREAKDOWN_SQL = CLEAN_TABLES_SQL + """
SELECT section, category, count(*) AS patent_count,
       round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS share_pct
FROM categories WHERE section IS NOT NULL GROUP BY section, category
ORDER BY patent_count DESC, section
"""

CATEGORY_TRENDS_SQL = CLEAN_TABLES_SQL + """,
dated AS (SELECT c.category, p.year FROM categories c JOIN patents p USING (patent_id)
          WHERE p.year BETWEEN 1990 AND 2025),
chosen AS (SELECT category FROM dated GROUP BY category ORDER BY count(*) DESC, category LIMIT 6)
SELECT year, category, count(*) AS patent_count FROM dated WHERE category IN (SELECT category FROM chosen)
GROUP BY year, category ORDER BY year, category
"""

_BRIDGE_COMPANY_ROWS = """,
joined AS (
  SELECT c.category, r.patent_id, co.name
  FROM relationships r JOIN categories c USING (patent_id) LEFT JOIN companies co USING (company_id)
  WHERE r.company_id IS NOT NULL)
"""

TOP_COMPANIES_BY_CATEGORY_SQL = CLEAN_TABLES_SQL + _BRIDGE_COMPANY_ROWS + """,
chosen AS (SELECT category FROM joined GROUP BY category ORDER BY count(*) DESC, category LIMIT 5),
per_name AS (
  SELECT category, name, count(*) AS patents,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, name) AS rn
  FROM joined WHERE name IS NOT NULL AND category IN (SELECT category FROM chosen)
  GROUP BY category, name)
SELECT category, name, patents FROM per_name WHERE rn <= 4 ORDER BY category, patents DESC, name
"""

CATEGORY_COMPANIES_DISTINCT_SQL = CLEAN_TABLES_SQL + _BRIDGE_COMPANY_ROWS + """,
chosen AS (SELECT category FROM joined GROUP BY category
           ORDER BY count(DISTINCT patent_id) DESC, category LIMIT 5),
per_name AS (
  SELECT category, name, count(DISTINCT patent_id) AS patents,
         row_number() OVER (PARTITION BY category ORDER BY count(DISTINCT patent_id) DESC, name) AS rn
  FROM joined WHERE name IS NOT NULL AND category IN (SELECT category FROM chosen)
  GROUP BY category, name)
SELECT category, name, patents FROM per_name WHERE rn <= 4 ORDER BY category, patents DESC, name
"""

_GROWTH = """,
growth AS (
  SELECT category,
         count(*) FILTER (WHERE year <= 2016) AS early_2010_2016,
         count(*) FILTER (WHERE year >= 2017) AS recent_2017_2025
  FROM categories JOIN patents USING (patent_id) WHERE year BETWEEN 2010 AND 2025 GROUP BY category),
g AS (
  SELECT category, early_2010_2016, recent_2017_2025,
         round_even((recent_2017_2025 - early_2010_2016) /
                    (CASE WHEN early_2010_2016 = 0 THEN 1 ELSE early_2010_2016 END) * 100 * 10, 0) / 10
           AS growth_pct
  FROM growth)
"""

CATEGORY_GROWTH_SQL = CLEAN_TABLES_SQL + _GROWTH + """
SELECT * FROM g ORDER BY growth_pct DESC, category
"""

GROWTH_LABELS_SQL = CLEAN_TABLES_SQL + _GROWTH + """
SELECT category, growth_pct,
       printf('%+.1f%%', growth_pct) AS label,
       CASE WHEN growth_pct > 0 THEN '▲' ELSE '▼' END AS arrow
FROM g
"""

SHORTENED_COMPANY_LABELS_SQL = CLEAN_TABLES_SQL + _BRIDGE_COMPANY_ROWS + """,
chosen AS (SELECT category FROM joined GROUP BY category ORDER BY count(*) DESC, category LIMIT 5),
per_name AS (
  SELECT category, name, count(*) AS patents,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, name) AS rn
  FROM joined WHERE name IS NOT NULL AND category IN (SELECT category FROM chosen)
  GROUP BY category, name)
SELECT category, name, patents,
       CASE WHEN length(name) <= 18 THEN name ELSE substring(name, 1, 18) || '…' END AS label
FROM per_name WHERE rn <= 4
"""


def run_category_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_breakdown(PatentData.read(spark, source_dir))


def run_category_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_trends(PatentData.read(spark, source_dir))


def run_top_companies_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_companies_by_category(PatentData.read(spark, source_dir))


def run_category_companies_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_companies_distinct(PatentData.read(spark, source_dir))


def run_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_growth(PatentData.read(spark, source_dir))


def run_growth_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return growth_labels(PatentData.read(spark, source_dir))


def run_shortened_company_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return shortened_company_labels(PatentData.read(spark, source_dir))
