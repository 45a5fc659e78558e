"""Yearly grant counts and the summaries built on them.

The yearly series has one row per year, so windows and global aggregates over
it are bounded by the number of years regardless of the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions import decade_label, round_half_even, strip_text
from grantlens.operators import centred_mean, keep_first
from grantlens.plans.clean import CLEAN_TABLES_SQL, sql_null_token, sql_strip, stripped_patent_id
from grantlens.operators.topk import sort_bounded
from grantlens.plans.model import PatentData
from grantlens.schemas import ORDER_COL, UNKNOWN


def yearly_trends(data: PatentData, y0: int = 1976, y1: int = 2025) -> DataFrame:
    """Patents per year present in [y0, y1], ascending; missing years absent."""
    return (
        data.yearly.where(F.col("year").between(y0, y1))
        .transform(sort_bounded, "year")
        .select(F.col("year").cast("int").alias("year"), "patent_count")
    )


def corpus_summary(data: PatentData) -> DataFrame:
    """Row counts of the entity tables, distinct active countries and the year
    span of all patents."""
    patents = data.patents.agg(
        F.count(F.lit(1)).alias("total_patents"),
        F.min("year").cast("int").alias("year_min"),
        F.max("year").cast("int").alias("year_max"),
    )
    inventors = data.inventors.agg(
        F.count(F.lit(1)).alias("inventors"),
        F.count_distinct(F.when(~F.col("country").isin(UNKNOWN, ""), F.col("country"))).alias(
            "countries"
        ),
    )
    companies = data.companies.agg(F.count(F.lit(1)).alias("companies"))
    # Three one-row aggregates.
    return patents.crossJoin(inventors).crossJoin(companies).select(
        "total_patents", "inventors", "companies", "countries", "year_min", "year_max"
    )


def rolling_average(data: PatentData, y0: int = 1995, y1: int = 2024, window: int = 5) -> DataFrame:
    """Patents per year in [y0, y1] with a centred ``window``-row mean, null
    unless the whole window exists."""
    yearly = data.yearly.where(F.col("year").between(y0, y1))
    return yearly.select(
        F.col("year").cast("int").alias("year"),
        F.col("patent_count").alias("patents"),
        centred_mean("patent_count", "year", window).alias("rolling5"),
    ).transform(sort_bounded, "year")


def recent_peak(data: PatentData, since: int = 2015, y0: int = 1976, y1: int = 2025) -> DataFrame:
    """Peak year (earliest on ties) and its count among years >= ``since``,
    plus the latest year of the series; no row without a recent year."""
    yearly = data.yearly.where(F.col("year").between(y0, y1))
    recent = F.col("year") >= since
    peak_key = F.when(recent, F.struct(F.col("patent_count").alias("n"), (-F.col("year")).alias("neg_year")))
    out = yearly.agg(
        F.count_if(recent).alias("_recent"),
        F.max(peak_key).alias("_peak"),
        F.max("year").cast("int").alias("latest_year"),
    )
    return out.where(F.col("_recent") > 0).select(
        (-F.col("_peak.neg_year")).cast("int").alias("peak_year"),
        F.col("_peak.n").alias("peak_patents"),
        "latest_year",
    )


def period_stats(data: PatentData, y0: int = 1995, y1: int = 2024) -> DataFrame:
    """Peak, truncated mean per year, total and first-to-last growth over the
    years present in [y0, y1]; no row when none is present."""
    yearly = data.yearly.where(F.col("year").between(y0, y1))
    out = yearly.agg(
        F.count(F.lit(1)).alias("_years"),
        F.max(F.struct(F.col("patent_count").alias("n"), (-F.col("year")).alias("neg_year"))).alias("_peak"),
        F.sum("patent_count").alias("period_total"),
        F.min_by("patent_count", "year").alias("_first"),
        F.max_by("patent_count", "year").alias("_last"),
    )
    return out.where(F.col("_years") > 0).select(
        (-F.col("_peak.neg_year")).cast("int").alias("peak_year"),
        F.col("_peak.n").alias("peak_patents"),
        # Counts are positive, so flooring the exact quotient truncates toward zero.
        F.floor(F.col("period_total") / F.col("_years")).cast("long").alias("annual_average"),
        F.col("period_total").cast("long").alias("period_total"),
        ((F.col("_last") - F.col("_first")) / F.col("_first") * 100).alias("growth_pct"),
    )


def decade_averages(data: PatentData, y0: int = 1995, y1: int = 2024) -> DataFrame:
    """Mean patents per year present, per decade of the range ('1990s')."""
    yearly = data.yearly.where(F.col("year").between(y0, y1))
    return (
        yearly.groupBy(decade_label(F.col("year")).alias("decade"))
        .agg(F.avg("patent_count").alias("avg"))
        .transform(sort_bounded, "decade")
    )


YEARLY_TRENDS_SQL = CLEAN_TABLES_SQL + """
SELECT year, patent_count FROM yearly WHERE year BETWEEN 1976 AND 2025 ORDER BY year
"""

CORPUS_SUMMARY_SQL = CLEAN_TABLES_SQL + """
SELECT (SELECT count(*) FROM patents) AS total_patents,
       (SELECT count(*) FROM inventors) AS inventors,
       (SELECT count(*) FROM companies) AS companies,
       (SELECT count(DISTINCT country) FROM inventors WHERE country NOT IN ('Unknown', '')) AS countries,
       (SELECT min(year) FROM patents) AS year_min,
       (SELECT max(year) FROM patents) AS year_max
"""

ROLLING_AVERAGE_SQL = CLEAN_TABLES_SQL + """
SELECT year, patent_count AS patents,
       CASE WHEN count(*) OVER w = 5 THEN avg(patent_count) OVER w END AS rolling5
FROM yearly WHERE year BETWEEN 1995 AND 2024
WINDOW w AS (ORDER BY year ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
ORDER BY year
"""

RECENT_PEAK_SQL = CLEAN_TABLES_SQL + """
SELECT (SELECT year FROM yearly WHERE year BETWEEN 2015 AND 2025
        ORDER BY patent_count DESC, year LIMIT 1) AS peak_year,
       (SELECT max(patent_count) FROM yearly WHERE year BETWEEN 2015 AND 2025) AS peak_patents,
       (SELECT max(year) FROM yearly WHERE year BETWEEN 1976 AND 2025) AS latest_year
WHERE EXISTS (SELECT 1 FROM yearly WHERE year BETWEEN 2015 AND 2025)
"""

PERIOD_STATS_SQL = CLEAN_TABLES_SQL + """,
r AS (SELECT * FROM yearly WHERE year BETWEEN 1995 AND 2024)
SELECT (SELECT year FROM r ORDER BY patent_count DESC, year LIMIT 1) AS peak_year,
       (SELECT max(patent_count) FROM r) AS peak_patents,
       CAST(floor((SELECT avg(patent_count) FROM r)) AS BIGINT) AS annual_average,
       (SELECT sum(patent_count) FROM r) AS period_total,
       ((SELECT patent_count FROM r ORDER BY year DESC LIMIT 1) -
        (SELECT patent_count FROM r ORDER BY year LIMIT 1)) /
        (SELECT patent_count FROM r ORDER BY year LIMIT 1) * 100 AS growth_pct
WHERE EXISTS (SELECT 1 FROM r)
"""

DECADE_AVERAGES_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(year - year % 10 AS VARCHAR) || 's' AS decade, avg(patent_count) AS avg
FROM yearly WHERE year BETWEEN 1995 AND 2024 GROUP BY 1 ORDER BY 1
"""


def run_yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_trends(PatentData.read(spark, source_dir))


def run_corpus_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return corpus_summary(PatentData.read(spark, source_dir))


def run_rolling_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_average(PatentData.read(spark, source_dir))


def run_recent_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_peak(PatentData.read(spark, source_dir))


def run_period_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return period_stats(PatentData.read(spark, source_dir))


def run_decade_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return decade_averages(PatentData.read(spark, source_dir))


def approx_corpus_summary(data: PatentData, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patents, inventors and companies of the raw
    extracts (HyperLogLog++ sketches merged map-side; no id shuffle)."""
    patents = data.raw("patent_raw").agg(
        F.approx_count_distinct(stripped_patent_id("patent_id"), rsd).alias("patents")
    )
    inventors = data.raw("inventor_raw").agg(F.approx_count_distinct("inventor_id", rsd).alias("inventors"))
    companies = data.raw("assignee_raw").agg(F.approx_count_distinct("assignee_id", rsd).alias("companies"))
    return patents.crossJoin(inventors).crossJoin(companies)


def run_approx_corpus_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_corpus_summary(PatentData.read(spark, source_dir))


def team_size_trends(data: PatentData, y0: int = 1976, y1: int = 2025) -> DataFrame:
    """Per grant year in [y0, y1]: patents with at least one linked inventor,
    the mean number of inventors on them, and the percent of them with a single
    inventor (2 decimals, halves to even)."""
    team = data.inventor_links.groupBy("patent_id").agg(F.count(F.lit(1)).alias("team"))
    years = data.patents.where(F.col("year").between(y0, y1)).select("patent_id", "year")
    per_year = team.join(years, "patent_id").groupBy("year").agg(
        F.count(F.lit(1)).alias("patents"),
        F.avg("team").alias("mean_team_size"),
        F.count_if(F.col("team") == 1).alias("_solo"),
    )
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        "patents",
        "mean_team_size",
        round_half_even(F.col("_solo") / F.col("patents") * 100, 2).alias("solo_share_pct"),
    ).transform(sort_bounded, "year")


TEAM_SIZE_TRENDS_SQL = CLEAN_TABLES_SQL + """,
team AS (SELECT patent_id, count(*) AS team FROM inventor_links GROUP BY patent_id)
SELECT p.year, count(*) AS patents, avg(t.team) AS mean_team_size,
       round_even(count(*) FILTER (WHERE t.team = 1) / count(*) * 100 * 100, 0) / 100 AS solo_share_pct
FROM team t JOIN patents p USING (patent_id) WHERE p.year BETWEEN 1976 AND 2025
GROUP BY p.year ORDER BY p.year
"""


def run_team_size_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_size_trends(PatentData.read(spark, source_dir))


def first_grant_fields(data: PatentData, fields: tuple[str, ...]) -> DataFrame:
    """(patent_id, year, *fields) from each patent's first raw grant row, the
    row the patents table keeps, for grant columns the clean table does not
    carry. One aggregation on the stripped id, with a map-side partial step."""
    raw = data.raw_extended("patent_raw", fields).select(
        stripped_patent_id("patent_id").alias("patent_id"), "patent_date", *fields, ORDER_COL
    ).where(F.col("patent_id").isNotNull())
    first = keep_first(raw, ["patent_id"], ["patent_date", *fields])
    return first.select(
        "patent_id", F.year(F.try_to_date(F.col("patent_date"), "yyyy-M-d")).cast("int").alias("year"), *fields
    )


def claims_per_year(data: PatentData, y0: int = 1976, y1: int = 2025) -> DataFrame:
    """Per grant year in [y0, y1]: patents, patents whose claim count is a
    whole number, and the mean and exact median claim count of those.

    Claim counts come from each patent's first raw grant row, the row the
    patents table keeps. The median is Spark's exact percentile, whose buffer
    holds one entry per distinct claim count, so it stays small at any size.
    """
    claims = first_grant_fields(data, ("num_claims",)).select(
        "year", strip_text("num_claims").try_cast("int").alias("claims")
    ).where(F.col("year").between(y0, y1))
    return claims.groupBy("year").agg(
        F.count(F.lit(1)).alias("patents"),
        F.count("claims").alias("with_claims"),
        F.avg("claims").alias("mean_claims"),
        F.median("claims").cast("double").alias("median_claims"),
    ).transform(sort_bounded, "year")


CLAIMS_PER_YEAR_SQL = f"""WITH claims_src AS (
  SELECT {sql_null_token("patent_id")}, {sql_null_token("patent_date")}, {sql_null_token("num_claims")},
         row_number() OVER () AS _ord FROM patent_raw),
first_row AS (
  SELECT * FROM (
    SELECT {sql_strip("patent_id")} AS patent_id, patent_date, num_claims,
           row_number() OVER (PARTITION BY {sql_strip("patent_id")} ORDER BY _ord) AS rn
    FROM claims_src WHERE {sql_strip("patent_id")} IS NOT NULL) WHERE rn = 1),
claims AS (
  SELECT CAST(year(CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
         try_cast({sql_strip("num_claims")} AS INTEGER) AS claims
  FROM first_row)
SELECT year, count(*) AS patents, count(claims) AS with_claims, avg(claims) AS mean_claims,
       CAST(quantile_cont(claims, 0.5) AS DOUBLE) AS median_claims
FROM claims WHERE year BETWEEN 1976 AND 2025 GROUP BY year ORDER BY year
"""


def run_claims_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return claims_per_year(PatentData.read(spark, source_dir))


def inventor_gender_share(data: PatentData, y0: int = 1976, y1: int = 2025) -> DataFrame:
    """Per grant year in [y0, y1]: inventor links (distinct patent-inventor
    pairs) by the inventor's gender, and the percent of links with a known
    gender that are female (2 decimals, halves to even; null without any).

    An inventor's gender is the first code in file order that reads as ``M``
    or ``F`` after trimming and upper-casing; inventors with none count as
    unknown. Links are first reduced to per-patent counts, so the join with
    the patents' years moves one row per patent, on the partitioning the
    per-patent aggregate already has.
    """
    raw = data.raw_extended("inventor_raw", ("gender_code",))
    coded = raw.select(
        "inventor_id", F.upper(strip_text("gender_code")).alias("gender"), ORDER_COL
    ).where(F.col("inventor_id").isNotNull() & F.col("gender").isin("M", "F"))
    gender = keep_first(coded, ["inventor_id"], ["gender"]).drop(ORDER_COL)
    per_patent = (
        data.inventor_links.join(gender, "inventor_id", "left")
        .groupBy("patent_id")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.count_if(F.col("gender") == "F").alias("female"),
            F.count_if(F.col("gender") == "M").alias("male"),
        )
    )
    years = data.patents.where(F.col("year").between(y0, y1)).select("patent_id", "year")
    per_year = per_patent.join(years, "patent_id").groupBy("year").agg(
        F.sum("links").alias("links"),
        F.sum("female").alias("female_links"),
        F.sum("male").alias("male_links"),
    )
    known = F.col("female_links") + F.col("male_links")
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        "links",
        "female_links",
        "male_links",
        (F.col("links") - known).alias("unknown_links"),
        F.when(known > 0, round_half_even(F.col("female_links") / known * 100, 2)).alias("female_share_pct"),
    ).transform(sort_bounded, "year")


INVENTOR_GENDER_SHARE_SQL = CLEAN_TABLES_SQL + f""",
gender_src AS (
  SELECT {sql_null_token("inventor_id")}, {sql_null_token("gender_code")}, row_number() OVER () AS _ord
  FROM inventor_raw),
gender AS (
  SELECT inventor_id, gender FROM (
    SELECT inventor_id, upper({sql_strip("gender_code")}) AS gender,
           row_number() OVER (PARTITION BY inventor_id ORDER BY _ord) AS rn
    FROM gender_src
    WHERE inventor_id IS NOT NULL AND upper({sql_strip("gender_code")}) IN ('M', 'F')) WHERE rn = 1),
per_year AS (
  SELECT p.year, count(*) AS links, count(*) FILTER (WHERE g.gender = 'F') AS female_links,
         count(*) FILTER (WHERE g.gender = 'M') AS male_links
  FROM inventor_links l JOIN patents p USING (patent_id) LEFT JOIN gender g USING (inventor_id)
  WHERE p.year BETWEEN 1976 AND 2025 GROUP BY p.year)
SELECT year, links, female_links, male_links, links - female_links - male_links AS unknown_links,
       CASE WHEN female_links + male_links > 0
            THEN round_even(female_links / (female_links + male_links) * 100 * 100, 0) / 100 END
         AS female_share_pct
FROM per_year ORDER BY year
"""


def run_inventor_gender_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventor_gender_share(PatentData.read(spark, source_dir))


def withdrawn_share(data: PatentData, y0: int = 1976, y1: int = 2025) -> DataFrame:
    """Per grant year in [y0, y1]: patents, withdrawn grants (flag ``1`` on the
    first grant row, after trimming), grants whose flag is neither ``0`` nor
    ``1``, and the withdrawn percent of all patents (2 decimals, halves to
    even)."""
    flags = first_grant_fields(data, ("withdrawn",)).select(
        "year", strip_text("withdrawn").alias("flag")
    ).where(F.col("year").between(y0, y1))
    per_year = flags.groupBy("year").agg(
        F.count(F.lit(1)).alias("patents"),
        F.count_if(F.col("flag") == "1").alias("withdrawn"),
        F.count_if(~F.coalesce(F.col("flag").isin("0", "1"), F.lit(False))).alias("unknown_flag"),
    )
    return per_year.select(
        "year",
        "patents",
        "withdrawn",
        "unknown_flag",
        round_half_even(F.col("withdrawn") / F.col("patents") * 100, 2).alias("withdrawn_share_pct"),
    ).transform(sort_bounded, "year")


WITHDRAWN_SHARE_SQL = f"""WITH flag_src AS (
  SELECT {sql_null_token("patent_id")}, {sql_null_token("patent_date")}, {sql_null_token("withdrawn")},
         row_number() OVER () AS _ord FROM patent_raw),
first_row AS (
  SELECT * FROM (
    SELECT {sql_strip("patent_id")} AS patent_id, patent_date, withdrawn,
           row_number() OVER (PARTITION BY {sql_strip("patent_id")} ORDER BY _ord) AS rn
    FROM flag_src WHERE {sql_strip("patent_id")} IS NOT NULL) WHERE rn = 1),
flags AS (
  SELECT CAST(year(CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
         {sql_strip("withdrawn")} AS flag
  FROM first_row)
SELECT year, count(*) AS patents, count(*) FILTER (WHERE flag = '1') AS withdrawn,
       count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('0', '1')) AS unknown_flag,
       round_even(count(*) FILTER (WHERE flag = '1') / count(*) * 100 * 100, 0) / 100 AS withdrawn_share_pct
FROM flags WHERE year BETWEEN 1976 AND 2025 GROUP BY year ORDER BY year
"""


def run_withdrawn_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return withdrawn_share(PatentData.read(spark, source_dir))
