"""Country analyses: inventor-country counts, shares, dashboard views and
decade matrix, and the owner (assignee) geography.

A patent counts once per country of any of its inventors. Country counts come
from the distinct (country, patent) pairs, aggregated with a map-side partial
step, so a country holding a large share of all links is not funnelled through
one task. Result frames after a limit are bounded (at most ``limit`` rows), so
windows over them need no partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.functions import decade, half_up_percent, iso2_of, iso3_of, round_half_even, strip_text
from grantlens.operators import running_sum, share_of_total, top_k, with_position
from grantlens.plans import clean
from grantlens.plans.clean import CLEAN_TABLES_SQL, sql_null_token, sql_strip, stripped_patent_id
from grantlens.operators.topk import sort_bounded
from grantlens.plans.model import PatentData
from grantlens.plans.trends import corpus_summary
from grantlens.schemas import ISO3_CODES, UNKNOWN

_PLACEHOLDERS = (UNKNOWN, "")
DECADES = (1970, 1980, 1990, 2000, 2010, 2020)


def country_patent_counts(data: PatentData, exclude: tuple[str, ...] = _PLACEHOLDERS) -> DataFrame:
    """(country, patents): distinct patents per inventor country, all countries
    except ``exclude``."""
    links = data.country_links.where(~F.col("country").isin(list(exclude)))
    return links.groupBy("country").agg(F.count(F.lit(1)).alias("patents"))


def country_counts(data: PatentData, limit: int = 10) -> DataFrame:
    """Leading countries by distinct patents, ties by country."""
    return top_k(country_patent_counts(data), [F.desc("patents"), F.asc("country")], limit)


def _linked_patents(data: PatentData) -> DataFrame:
    """One row: the number of distinct patents with an inventor link."""
    return data.inventor_links.agg(F.count_distinct("patent_id").alias("_linked"))


def _top_countries(data: PatentData, exclude: tuple, limit: int) -> DataFrame:
    counts = country_patent_counts(data, exclude).where(F.col("country").isNotNull())
    top = top_k(counts, [F.desc("patents"), F.asc("country")], limit)
    return (
        top.crossJoin(F.broadcast(_linked_patents(data)))
        .transform(sort_bounded, F.desc("patents"), F.asc("country"))
        .select(
            "country",
            F.col("patents").alias("patent_count"),
            half_up_percent(F.col("patents"), F.col("_linked"), 2).alias("share_pct"),
        )
    )


def top_countries(data: PatentData, limit: int = 20) -> DataFrame:
    """Top inventor countries (all but exactly 'Unknown') with their share of
    all patents that have an inventor link, 2 decimals, halves away from zero."""
    return _top_countries(data, (UNKNOWN,), limit)


def top_countries_known(data: PatentData, limit: int = 20) -> DataFrame:
    """As ``top_countries`` but also without 'UNKNOWN' (missing countries)."""
    return _top_countries(data, (UNKNOWN, UNKNOWN.upper()), limit)


def approx_country_counts(data: PatentData, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patents for every country. Repeated links don't change a
    HyperLogLog++ sketch, so they are not made distinct first."""
    rows = clean.inventor_links(data.raw("inventor_raw")) if data.is_raw else data.inventor_links
    links = rows.join(data.inventors.select("inventor_id", "country"), "inventor_id")
    return (
        links.where(~F.col("country").isin(list(_PLACEHOLDERS)))
        .groupBy("country")
        .agg(F.greatest(F.approx_count_distinct("patent_id", rsd), F.lit(1)).cast("long").alias("patents"))
    )


def country_distribution(data: PatentData, n: int = 30) -> DataFrame:
    """Top ``n`` countries with ISO-3 code, share of the top-``n`` total
    (2 decimals, halves to even), position and cumulative share."""
    top = country_counts(data, n)
    shares = with_position(top, [F.desc("patents"), F.asc("country")], "rank").withColumn(
        "share", round_half_even(share_of_total(F.col("patents")), 2)
    )
    return shares.select(
        "country",
        "patents",
        iso3_of(F.col("country")).alias("iso3"),
        "share",
        F.col("rank").cast("int").alias("rank"),
        round_half_even(running_sum(F.col("share"), [F.col("rank")]), 2).alias("cumshare"),
    ).transform(sort_bounded, "rank")


def countries_with_other(data: PatentData, head: int = 8, n: int = 30) -> DataFrame:
    """The first ``head`` distribution rows plus an 'Other' row summing the
    rest (always present, zero when nothing is left)."""
    dist = country_distribution(data, n)
    rest = dist.where(F.col("rank") > head).agg(
        F.coalesce(F.sum("patents"), F.lit(0)).cast("long").alias("patents"),
        F.coalesce(F.sum("share"), F.lit(0.0)).alias("share"),
    )
    other = rest.select(
        F.lit("Other").alias("country"),
        "patents",
        F.lit(None).cast("string").alias("iso3"),
        "share",
        F.lit(head + 1).alias("rank"),
        F.lit(100.0).alias("cumshare"),
    )
    return dist.where(F.col("rank") <= head).unionByName(other).transform(sort_bounded, "rank")


def country_profile(data: PatentData, code: str | None = None, fallback: int = 15) -> DataFrame:
    """The distribution row of one country (ISO-2, or ISO-3 from the code
    list), or the first ``fallback`` rows when none matches."""
    dist = country_distribution(data)
    if code is None:
        return dist.where(F.col("rank") <= fallback)
    target = iso2_of(F.lit(code))
    hit = F.col("country") == target
    any_hit = F.max(hit.cast("int")).over(Window.partitionBy())
    return (
        dist.withColumn("_any", any_hit)
        .where(F.when(F.col("_any") == 1, hit).otherwise(F.col("rank") <= fallback))
        .drop("_any")
        .transform(sort_bounded, "rank")
    )


def country_concentration(data: PatentData, top: int = 3, sep: str = " · ") -> DataFrame:
    """Leading country, summed share and codes of the first ``top`` countries,
    and the number of active countries; no row without countries."""
    dist = country_distribution(data)
    head = dist.where(F.col("rank") <= top)
    ranked_codes = F.sort_array(F.collect_list(F.struct("rank", "country")))
    summary = head.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("country", "rank").alias("leader"),
        F.min_by("patents", "rank").alias("leader_patents"),
        F.min_by("share", "rank").alias("leader_share"),
        F.sum("share").alias("top_share"),
        F.array_join(F.transform(ranked_codes, lambda s: s["country"]), sep).alias("top_countries"),
    )
    active = corpus_summary(data).select(F.col("countries").alias("countries_active"))
    return summary.where(F.col("_rows") > 0).crossJoin(active).select(
        "leader", "leader_patents", "leader_share", "top_share", "top_countries", "countries_active"
    )


def country_shares(data: PatentData, n: int = 20) -> DataFrame:
    """Top ``n`` countries with share of the top-``n`` total, 2 decimals,
    halves to even."""
    top = country_counts(data, n)
    return top.select(
        "country", "patents", round_half_even(share_of_total(F.col("patents")), 2).alias("share")
    ).transform(sort_bounded, F.desc("patents"), F.asc("country"))


def country_decade_matrix(data: PatentData, top: int = 12, decades: tuple[int, ...] = DECADES) -> DataFrame:
    """Distinct patents per country and decade for the ``top`` countries with
    the largest sums, one column per decade, zero where there is none."""
    links = data.country_links.where(~F.col("country").isin(list(_PLACEHOLDERS)))
    dated = links.join(
        data.patents.where(F.col("year").isNotNull()).select("patent_id", decade(F.col("year")).alias("decade")),
        "patent_id",
    )
    cells = dated.groupBy("country", "decade").agg(F.count(F.lit(1)).alias("cell"))
    chosen = top_k(
        cells.groupBy("country").agg(F.sum("cell").alias("_sum")), [F.desc("_sum"), F.asc("country")], top
    )
    kept = cells.join(F.broadcast(chosen), "country")
    matrix = kept.groupBy("country", "_sum").pivot("decade", list(decades)).agg(F.first("cell"))
    return matrix.transform(sort_bounded, F.desc("_sum"), F.asc("country")).select(
        "country", *[F.coalesce(F.col(str(d)), F.lit(0)).cast("long").alias(str(d)) for d in decades]
    )


_LINKED = "(SELECT count(DISTINCT patent_id) FROM inventor_links)"
_COUNTRY_COUNTS = """,
country_pat AS (
  SELECT i.country, count(DISTINCT l.patent_id) AS patents
  FROM inventor_links l JOIN inventors i USING (inventor_id)
  WHERE i.country NOT IN ('Unknown', '') GROUP BY i.country)
"""

TOP_COUNTRIES_SQL = CLEAN_TABLES_SQL + _COUNTRY_COUNTS + f"""
SELECT country, patents AS patent_count,
       CAST((20000 * patents + {_LINKED}) // (2 * {_LINKED}) AS DOUBLE) / 100 AS share_pct
FROM country_pat ORDER BY patents DESC, country LIMIT 20
"""

TOP_COUNTRIES_KNOWN_SQL = CLEAN_TABLES_SQL + _COUNTRY_COUNTS + f"""
SELECT country, patents AS patent_count,
       CAST((20000 * patents + {_LINKED}) // (2 * {_LINKED}) AS DOUBLE) / 100 AS share_pct
FROM country_pat WHERE country <> 'UNKNOWN' ORDER BY patents DESC, country LIMIT 20
"""

COUNTRY_COUNTS_SQL = CLEAN_TABLES_SQL + _COUNTRY_COUNTS + """
SELECT country, patents FROM country_pat ORDER BY patents DESC, country LIMIT 10
"""

_ISO3_CASE = "CASE country " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ISO3_CODES.items()) + " ELSE country END"

_DISTRIBUTION = _COUNTRY_COUNTS + f""",
top30 AS (SELECT * FROM country_pat ORDER BY patents DESC, country LIMIT 30),
shares AS (
  SELECT country, patents, {_ISO3_CASE} AS iso3,
         round_even(patents / sum(patents) OVER () * 100 * 100, 0) / 100 AS share,
         CAST(row_number() OVER (ORDER BY patents DESC, country) AS INTEGER) AS rank
  FROM top30),
dist AS (
  SELECT country, patents, iso3, share, rank,
         round_even(sum(share) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) * 100, 0) / 100 AS cumshare
  FROM shares)
"""

COUNTRY_DISTRIBUTION_SQL = CLEAN_TABLES_SQL + _DISTRIBUTION + """
SELECT * FROM dist ORDER BY rank
"""

COUNTRIES_WITH_OTHER_SQL = CLEAN_TABLES_SQL + _DISTRIBUTION + """
SELECT * FROM dist WHERE rank <= 8
UNION ALL
SELECT 'Other', CAST(coalesce(sum(patents), 0) AS BIGINT), NULL, coalesce(sum(share), 0.0), 9, 100.0
FROM dist WHERE rank > 8
"""

COUNTRY_PROFILE_SQL = CLEAN_TABLES_SQL + _DISTRIBUTION + """
SELECT * FROM dist WHERE rank <= 15
"""

COUNTRY_CONCENTRATION_SQL = CLEAN_TABLES_SQL + _DISTRIBUTION + """
SELECT (SELECT country FROM dist WHERE rank = 1) AS leader,
       (SELECT patents FROM dist WHERE rank = 1) AS leader_patents,
       (SELECT share FROM dist WHERE rank = 1) AS leader_share,
       (SELECT sum(share) FROM dist WHERE rank <= 3) AS top_share,
       (SELECT string_agg(country, ' · ' ORDER BY rank) FROM dist WHERE rank <= 3) AS top_countries,
       (SELECT count(DISTINCT country) FROM inventors WHERE country NOT IN ('Unknown', ''))
         AS countries_active
WHERE EXISTS (SELECT 1 FROM dist)
"""

COUNTRY_SHARES_SQL = CLEAN_TABLES_SQL + _COUNTRY_COUNTS + """,
top20 AS (SELECT * FROM country_pat ORDER BY patents DESC, country LIMIT 20)
SELECT country, patents, round_even(patents / sum(patents) OVER () * 100 * 100, 0) / 100 AS share
FROM top20 ORDER BY patents DESC, country
"""

COUNTRY_DECADE_MATRIX_SQL = CLEAN_TABLES_SQL + """,
cells AS (
  SELECT i.country, p.year - p.year % 10 AS decade, count(DISTINCT l.patent_id) AS cell
  FROM inventor_links l JOIN inventors i USING (inventor_id) JOIN patents p USING (patent_id)
  WHERE i.country NOT IN ('Unknown', '') AND p.year IS NOT NULL
  GROUP BY 1, 2),
chosen AS (SELECT country, sum(cell) AS s FROM cells GROUP BY 1 ORDER BY s DESC, country LIMIT 12)
SELECT c.country,
""" + ",\n".join(
    f"       CAST(coalesce(sum(CASE WHEN decade = {d} THEN cell END), 0) AS BIGINT) AS \"{d}\""
    for d in DECADES
) + """
FROM cells c JOIN chosen USING (country) GROUP BY c.country, chosen.s ORDER BY chosen.s DESC, c.country
"""


def run_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_countries(PatentData.read(spark, source_dir))


def run_top_countries_known(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_countries_known(PatentData.read(spark, source_dir))


def run_country_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_counts(PatentData.read(spark, source_dir))


def run_approx_country_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_country_counts(PatentData.read(spark, source_dir))


def run_country_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_distribution(PatentData.read(spark, source_dir))


def run_countries_with_other(spark: SparkSession, source_dir: str) -> DataFrame:
    return countries_with_other(PatentData.read(spark, source_dir))


def run_country_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_profile(PatentData.read(spark, source_dir))


def run_country_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_concentration(PatentData.read(spark, source_dir))


def run_country_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_shares(PatentData.read(spark, source_dir))


def run_country_decade_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_decade_matrix(PatentData.read(spark, source_dir))


def assignee_country_counts(data: PatentData) -> DataFrame:
    """Owner geography: per country, distinct patents with an owner located
    there and distinct owners, most patents first (ties by country).

    An owner row's country is the trimmed, upper-cased country of the first
    location row of its location id; owner rows without a location, or whose
    location has no country, are left out, as are rows without a patent or
    owner id. The location table has a fixed size, so the adaptive planner
    broadcasts it when small and splits a location that holds a large share of
    owner rows otherwise; the distinct counts aggregate (country, id) pairs
    map-side first, so a large country is not funnelled through one task.
    """
    owners = (
        data.raw_extended("assignee_raw", ("location_id",))
        .select(
            stripped_patent_id("patent_id").alias("patent_id"),
            F.col("assignee_id").alias("company_id"),
            "location_id",
        )
        .where(
            F.col("patent_id").isNotNull() & F.col("company_id").isNotNull() & F.col("location_id").isNotNull()
        )
        .distinct()
    )
    places = clean.first_locations(data.raw("location_raw")).select(
        "location_id", F.nullif(F.upper(strip_text("disambig_country")), F.lit("")).alias("country")
    ).where(F.col("country").isNotNull())
    located = owners.join(places, "location_id")
    return located.groupBy("country").agg(
        F.count_distinct("patent_id").alias("patents"),
        F.count_distinct("company_id").alias("companies"),
    ).transform(sort_bounded, F.desc("patents"), F.asc("country"))


ASSIGNEE_COUNTRY_COUNTS_SQL = f"""WITH owner_src AS (
  SELECT {sql_null_token("patent_id")}, {sql_null_token("assignee_id")}, {sql_null_token("location_id")}
  FROM assignee_raw),
place_src AS (
  SELECT {sql_null_token("location_id")}, {sql_null_token("disambig_country")}, row_number() OVER () AS _ord
  FROM location_raw),
place AS (
  SELECT location_id, upper({sql_strip("disambig_country")}) AS country FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY _ord) AS rn
    FROM place_src WHERE location_id IS NOT NULL) WHERE rn = 1),
owner AS (
  SELECT DISTINCT {sql_strip("patent_id")} AS patent_id, assignee_id AS company_id, location_id
  FROM owner_src)
SELECT p.country, count(DISTINCT o.patent_id) AS patents, count(DISTINCT o.company_id) AS companies
FROM owner o JOIN place p USING (location_id)
WHERE o.patent_id IS NOT NULL AND o.company_id IS NOT NULL AND p.country IS NOT NULL
GROUP BY p.country ORDER BY patents DESC, p.country
"""


def run_assignee_country_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return assignee_country_counts(PatentData.read(spark, source_dir))
