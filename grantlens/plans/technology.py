"""Technologies by CPC class, the classes that patents combine, and rising terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.operators import top_k_per_group
from grantlens.operators.sets import pairs_within
from grantlens.plans.clean import CLEAN_TABLES_SQL, sql_strip, stripped_patent_id
from grantlens.plans.model import PatentData
from grantlens.plans.similar import words_of
from grantlens.sources.fs import work_dir

EARLY, RECENT = (2010, 2016), (2017, 2025)


def cpc_class_trends(data: PatentData, categories: DataFrame | None = None) -> DataFrame:
    """(section, cpc_class, year, patent_count, class_total, section_rank): patents per
    primary class and grant year, with the class's patents of all years and its place in
    the section by them (ties by class)."""
    primary = (data.categories if categories is None else categories).select("patent_id", "section", "cpc_class")
    years = data.patents.select("patent_id", "year")
    per_year = primary.join(years, "patent_id").dropna().groupBy("section", "cpc_class", "year").agg(
        F.count(F.lit(1)).alias("patent_count")
    )
    # All windows run over classes and years, a small frame. Years of a class share its
    # total and name, so they share their dense rank.
    totals = per_year.withColumn("class_total", F.sum("patent_count").over(Window.partitionBy("section", "cpc_class")))
    place = Window.partitionBy("section").orderBy(F.desc("class_total"), F.asc("cpc_class"))
    return totals.select(
        "section",
        "cpc_class",
        F.col("year").cast("int").alias("year"),
        "patent_count",
        "class_total",
        F.dense_rank().over(place).cast("int").alias("section_rank"),
    )


def technology_convergence(data: PatentData) -> DataFrame:
    """(class_a, class_b, patents, first_date, first_patent_id, early_2010_2016,
    recent_2017_2025, lift): pairs of CPC classes on the same patent, the first patent that
    had both, their use in two periods, and how much more often they meet than by chance.

    All codes of a patent count, so this needs the raw extracts; patents without a date or
    a class are left out."""
    codes = data.raw("cpc_raw").select(stripped_patent_id("patent_id").alias("patent_id"), "cpc_class").dropna()
    dated = data.patents.where(F.col("filing_date").isNotNull()).select("patent_id", "filing_date", "year")
    work_dir(data.spark)
    sets = codes.groupBy("patent_id").agg(F.sort_array(F.collect_set("cpc_class")).alias("classes"))
    sets = sets.join(dated, "patent_id").checkpoint()
    total = sets.agg(F.count(F.lit(1)).alias("total"))
    single = sets.select(F.explode("classes").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("patent_id", "filing_date", "year", F.inline(pairs_within(F.col("classes"), ("class_a", "class_b"))))
    first = F.min(F.struct("filing_date", "patent_id"))
    met = pairs.groupBy("class_a", "class_b").agg(
        F.count(F.lit(1)).alias("patents"),
        first.alias("first"),
        F.count_if(F.col("year").between(*EARLY)).alias("early_2010_2016"),
        F.count_if(F.col("year").between(*RECENT)).alias("recent_2017_2025"),
    )
    for side in ("a", "b"):
        met = met.join(single.select(F.col("name").alias(f"class_{side}"), F.col("n").alias(f"n_{side}")), f"class_{side}")
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return met.crossJoin(F.broadcast(total)).select(  # one row
        "class_a",
        "class_b",
        "patents",
        F.col("first.filing_date").alias("first_date"),
        F.col("first.patent_id").alias("first_patent_id"),
        "early_2010_2016",
        "recent_2017_2025",
        (F.col("patents").cast("double") * F.col("total") / chance).alias("lift"),
    )


def _terms(text: str) -> Column:
    """Words of a text, and each two that follow one another."""

    def with_pairs(words: Column) -> Column:
        before = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
        after = F.slice(words, 2, F.size(words))
        return F.concat(words, F.zip_with(before, after, lambda a, b: F.concat_ws(" ", a, b)))

    # As an element of an array, the words are found once, not wherever they are used.
    return F.get(F.transform(F.array(words_of(F.coalesce(F.col(text), F.lit("")))), with_pairs), F.lit(0))


def emerging_terms(data: PatentData, limit: int = 20) -> DataFrame:
    """(category, rank, term, early_patents, recent_patents, score): words and pairs of
    words in titles and abstracts whose share of a category's patents rose most clearly from
    2010-2016 to 2017-2025, by the two-proportion z score. Terms in all of its patents and
    categories without patents in one of the periods are left out."""
    recent = F.col("year") >= RECENT[0]
    dated = data.patents.where(F.col("year").between(EARLY[0], RECENT[1])).select("patent_id", "title", "abstract", recent.alias("recent"))
    read = dated.join(data.categories.select("patent_id", "category"), "patent_id")
    count = lambda name, flag: F.count_if(flag).alias(name)
    sizes = read.groupBy("category").agg(count("_a", ~F.col("recent")), count("_b", F.col("recent")))
    terms = F.array_distinct(F.concat(_terms("title"), _terms("abstract")))
    used = read.select("category", "recent", F.explode(terms).alias("term")).groupBy("category", "term").agg(
        count("early_patents", ~F.col("recent")), count("recent_patents", F.col("recent"))
    )
    both = F.col("early_patents") + F.col("recent_patents")
    share = both / (F.col("_a") + F.col("_b"))
    rise = F.col("recent_patents") / F.col("_b") - F.col("early_patents") / F.col("_a")
    score = rise / F.sqrt(share * (1 - share) * (1 / F.col("_a") + 1 / F.col("_b")))
    # One row a category: the join sends the sizes to the terms.
    scored = used.join(F.broadcast(sizes.where("_a > 0 AND _b > 0")), "category").where(both < F.col("_a") + F.col("_b"))
    best = top_k_per_group(scored.withColumn("score", score).where("score > 0"), ["category"], [F.desc("score"), F.asc("term")], limit)
    place = Window.partitionBy("category").orderBy(F.desc("score"), F.asc("term"))
    return best.select("category", F.row_number().over(place).alias("rank"), "term", "early_patents", "recent_patents", "score")


def run_cpc_class_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return cpc_class_trends(PatentData.read(spark, source_dir))


def run_technology_convergence(spark: SparkSession, source_dir: str) -> DataFrame:
    return technology_convergence(PatentData.read(spark, source_dir))


def run_emerging_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return emerging_terms(PatentData.read(spark, source_dir))


CPC_CLASS_TRENDS_SQL = CLEAN_TABLES_SQL + """,
per_year AS (
  SELECT section, cpc_class, year, count(*) AS patent_count FROM categories JOIN patents USING (patent_id)
  WHERE section IS NOT NULL AND cpc_class IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
classes AS (
  SELECT section, cpc_class, sum(patent_count)::BIGINT AS class_total,
         row_number() OVER (PARTITION BY section ORDER BY sum(patent_count) DESC, cpc_class)::INTEGER AS section_rank
  FROM per_year GROUP BY section, cpc_class)
SELECT section, cpc_class, year, patent_count, class_total, section_rank
FROM per_year JOIN classes USING (section, cpc_class)
"""

TECHNOLOGY_CONVERGENCE_SQL = CLEAN_TABLES_SQL + f""",
codes AS (
  SELECT DISTINCT p.patent_id, p.filing_date, p.year, c.cpc_class
  FROM (SELECT {sql_strip("patent_id")} AS patent_id, cpc_class FROM cpc_raw_src) c JOIN patents p USING (patent_id)
  WHERE c.cpc_class IS NOT NULL AND p.filing_date IS NOT NULL),
n AS (SELECT cpc_class, count(*) AS n FROM codes GROUP BY cpc_class),
met AS (
  SELECT a.cpc_class AS class_a, b.cpc_class AS class_b, count(*) AS patents, min(a.filing_date) AS first_date,
         arg_min(a.patent_id, (a.filing_date, a.patent_id)) AS first_patent_id,
         count(*) FILTER (WHERE a.year BETWEEN 2010 AND 2016) AS early_2010_2016,
         count(*) FILTER (WHERE a.year BETWEEN 2017 AND 2025) AS recent_2017_2025
  FROM codes a JOIN codes b ON a.patent_id = b.patent_id AND a.cpc_class < b.cpc_class GROUP BY ALL)
SELECT met.*, patents::DOUBLE * (SELECT count(DISTINCT patent_id) FROM codes) / (a.n::DOUBLE * b.n) AS lift
FROM met JOIN n a ON a.cpc_class = class_a JOIN n b ON b.cpc_class = class_b
"""
