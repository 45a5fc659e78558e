"""Cleaning jobs: raw extracts -> patents, inventors, companies, bridge, categories.

Inputs are raw extracts as returned by ``grantlens.sources.read_extract``:
text columns with null tokens already mapped to null, plus ``_ord``.
Every "first row per key" uses ``_ord``, so results do not depend on how the
input is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions import full_name, section_label, strip_text, title_case
from grantlens.operators import keep_first
from grantlens.schemas import (
    NULL_TOKENS,
    ORDER_COL,
    RAW_COLUMNS,
    SECTION_LABELS,
    UNKNOWN,
    WHITESPACE_CHARS,
)


def _nonempty(c):
    return F.nullif(c, F.lit(""))


def first_abstracts(abstract_raw: DataFrame) -> DataFrame:
    """First abstract row per raw (unstripped) patent id."""
    abstracts = abstract_raw.where(F.col("patent_id").isNotNull())
    return keep_first(abstracts, ["patent_id"], ["patent_abstract"]).drop(ORDER_COL)


def clean_patents(patent_raw: DataFrame, abstract_raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per stripped patent id, from its first raw row.

    The abstract is the first abstract row whose id equals the kept row's raw
    id, so padded ids usually find none. Titles default to 'Unknown' when
    missing and become null when only whitespace; dates that do not parse as
    year-month-day give null date and year. ``keep_order`` adds ``_ord``, the
    position of the kept raw row.
    """
    raw = patent_raw.select(
        F.col("patent_id").alias("raw_id"),
        _nonempty(strip_text("patent_id")).alias("patent_id"),
        "patent_type",
        "patent_date",
        "patent_title",
        ORDER_COL,
    ).where(F.col("patent_id").isNotNull())
    first = keep_first(raw, ["patent_id"], ["raw_id", "patent_type", "patent_date", "patent_title"])
    # The abstract side is one row per raw id after its own first-row step, so
    # the join cannot multiply patents.
    joined = first.join(
        first_abstracts(abstract_raw).withColumnRenamed("patent_id", "raw_id"), "raw_id", "left"
    )
    return finish_patents(joined, [ORDER_COL] if keep_order else [])


def grant_date():
    """The grant date of a raw row, null where the text is none."""
    return F.try_to_date(F.col("patent_date"), "yyyy-M-d")


def finish_patents(kept: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Final projection of kept grant rows (patent_id stripped, raw title,
    date and type, joined abstract) into the patents schema."""
    filing_date = grant_date()
    return kept.select(
        "patent_id",
        _nonempty(strip_text(F.coalesce(F.col("patent_title"), F.lit(UNKNOWN)))).alias("title"),
        _nonempty(strip_text("patent_abstract")).alias("abstract"),
        filing_date.alias("filing_date"),
        F.year(filing_date).cast("int").alias("year"),
        F.col("patent_type").alias("type"),
        *(extra or []),
    )


def first_locations(location_raw: DataFrame) -> DataFrame:
    """First location row per non-null location id."""
    locations = location_raw.where(F.col("location_id").isNotNull())
    return keep_first(locations, ["location_id"], ["disambig_country"]).drop(ORDER_COL)


def clean_inventors(
    inventor_raw: DataFrame, location_raw: DataFrame, keep_order: bool = False
) -> DataFrame:
    """One row per inventor id, from its first raw row, with display name and
    the country of that row's location.

    A missing or unmatched country becomes 'UNKNOWN' (filled, then
    upper-cased) while a whitespace-only one becomes 'Unknown'.
    """
    inventors = keep_first(
        inventor_raw.where(F.col("inventor_id").isNotNull()),
        ["inventor_id"],
        ["disambig_inventor_name_first", "disambig_inventor_name_last", "location_id"],
    )
    # location_raw does not grow with the patent count; the join is left to
    # the adaptive planner, which broadcasts it when its measured size is small
    # and splits a location that holds a large share of inventors otherwise.
    joined = inventors.join(first_locations(location_raw), "location_id", "left")
    name = full_name("disambig_inventor_name_first", "disambig_inventor_name_last")
    country = F.upper(strip_text(F.coalesce(F.col("disambig_country"), F.lit(UNKNOWN))))
    return joined.select(
        "inventor_id",
        F.coalesce(_nonempty(name), F.lit(UNKNOWN)).alias("name"),
        F.coalesce(_nonempty(country), F.lit(UNKNOWN)).alias("country"),
        *([ORDER_COL] if keep_order else []),
    )


def clean_companies(assignee_raw: DataFrame, keep_order: bool = False, keep_kind: bool = False) -> DataFrame:
    """One row per assignee id, from its first raw row: the organisation name,
    else the individual's full name, else 'Unknown'. ``keep_kind`` adds
    ``is_organisation``, whether the name is that of an organisation."""
    companies = keep_first(
        assignee_raw.where(F.col("assignee_id").isNotNull()),
        ["assignee_id"],
        [
            "disambig_assignee_organization",
            "disambig_assignee_individual_name_first",
            "disambig_assignee_individual_name_last",
        ],
    )
    person = full_name(
        "disambig_assignee_individual_name_first", "disambig_assignee_individual_name_last"
    )
    organisation = _nonempty(strip_text("disambig_assignee_organization"))
    name = F.coalesce(organisation, _nonempty(person), F.lit(UNKNOWN))
    return companies.select(
        F.col("assignee_id").alias("company_id"),
        name.alias("name"),
        *([ORDER_COL] if keep_order else []),
        *([organisation.isNotNull().alias("is_organisation")] if keep_kind else []),
    )


def _pairs(df: DataFrame, id_col: str, name: str, with_order: bool) -> DataFrame:
    pairs = df.where(F.col("patent_id").isNotNull()).select(
        F.col("patent_id").alias("raw_id"), F.col(id_col).alias(name), ORDER_COL
    )
    if with_order:
        # The pair's position is that of its first raw row.
        return pairs.groupBy("raw_id", name).agg(F.min(ORDER_COL).alias(f"{name}_ord"))
    return pairs.select("raw_id", name).distinct()


def inventor_pairs(inventor_raw: DataFrame, with_order: bool = False) -> DataFrame:
    """Distinct (raw patent id, inventor id) pairs with a patent id; the
    inventor id may be null. ``with_order`` adds the pair's first position."""
    return _pairs(inventor_raw, "inventor_id", "inventor_id", with_order)


def assignee_pairs(assignee_raw: DataFrame, with_order: bool = False) -> DataFrame:
    """Distinct (raw patent id, company id) pairs with a patent id; the
    company id may be null. ``with_order`` adds the pair's first position."""
    return _pairs(assignee_raw, "assignee_id", "company_id", with_order)


def stripped_patent_id(raw_id: str = "raw_id"):
    return _nonempty(strip_text(raw_id))


def bridge_from_pairs(inv_pairs: DataFrame, asg_pairs: DataFrame) -> DataFrame:
    """Every inventor pair of a raw patent id with every assignee pair of it; a
    side with no pair gives a null id. Matching is on the raw id, stripping
    follows."""
    joined = inv_pairs.join(asg_pairs, "raw_id", "full_outer")
    return joined.select(
        stripped_patent_id().alias("patent_id"), "inventor_id", "company_id"
    )


def clean_relationships(inventor_raw: DataFrame, assignee_raw: DataFrame) -> DataFrame:
    """The patent-inventor-company bridge (repeated rows kept)."""
    return bridge_from_pairs(inventor_pairs(inventor_raw), assignee_pairs(assignee_raw))


def inventor_links(inventor_raw: DataFrame) -> DataFrame:
    """(patent_id, inventor_id) of every raw row with both: made distinct, exactly
    the pairs of the bridge rows that have an inventor, without the assignee fan-out."""
    return (
        inventor_raw.where(F.col("patent_id").isNotNull() & F.col("inventor_id").isNotNull())
        .select(stripped_patent_id("patent_id").alias("patent_id"), "inventor_id")
        .where(F.col("patent_id").isNotNull())
    )


def company_links(assignee_raw: DataFrame) -> DataFrame:
    """Distinct (patent_id, company_id), both non-null: the pairs of the bridge
    rows that have a company."""
    return (
        assignee_raw.where(F.col("patent_id").isNotNull() & F.col("assignee_id").isNotNull())
        .select(
            stripped_patent_id("patent_id").alias("patent_id"),
            F.col("assignee_id").alias("company_id"),
        )
        .where(F.col("patent_id").isNotNull())
        .distinct()
    )


def weighted_company_rows(inventor_raw: DataFrame, assignee_raw: DataFrame) -> DataFrame:
    """Bridge rows that have a company, as (patent_id, company_id, rows).

    A bridge row per inventor pair exists for each assignee pair, so the rows
    of one assignee pair number max(inventor pairs of its raw id, 1). Counting
    instead of emitting them keeps the inventor x assignee fan-out out of
    aggregations that only count rows.
    """
    per_patent = inventor_pairs(inventor_raw).groupBy("raw_id").agg(F.count(F.lit(1)).alias("_inv"))
    pairs = assignee_pairs(assignee_raw).where(F.col("company_id").isNotNull())
    return pairs.join(per_patent, "raw_id", "left").select(
        stripped_patent_id().alias("patent_id"),
        "company_id",
        F.coalesce(F.col("_inv"), F.lit(1)).cast("long").alias("rows"),
    )


def classify_primary_cpc(cpc_raw: DataFrame) -> DataFrame:
    """Each patent's first inventional CPC row (file order), with its section
    labelled; sections are matched exactly, anything else is 'Other'."""
    kept = cpc_raw.where(
        (F.lower(F.col("cpc_type")) == "inventional") & F.col("patent_id").isNotNull()
    )
    first = keep_first(kept, ["patent_id"], ["cpc_section", "cpc_class", "cpc_subclass"])
    return first.select(
        "patent_id",
        F.col("cpc_section").alias("section"),
        section_label(F.col("cpc_section")).alias("category"),
        "cpc_class",
        "cpc_subclass",
    )


def classify_by_patent_type(patents: DataFrame) -> DataFrame:
    """Fallback classification from the grant type when no CPC extract exists."""
    section = F.coalesce(_nonempty(F.col("type")), F.lit("utility"))
    return patents.select(
        "patent_id",
        section.alias("section"),
        title_case(section).alias("category"),
        section.alias("cpc_class"),
        section.alias("cpc_subclass"),
    )


# Reference SQL (DuckDB dialect) for the clean tables, over views named like the
# raw extracts. It states the cleaning rules in plain SQL and is the common
# prefix of every analysis's reference query; tests compare the Spark jobs with
# it. Window functions over an empty OVER () number rows in scan order.
def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_SQL_TOKENS = ", ".join(_sql_text(t) for t in NULL_TOKENS)
_SQL_WS = _sql_text(WHITESPACE_CHARS)


def sql_null_token(column: str) -> str:
    return f"CASE WHEN {column} IN ({_SQL_TOKENS}) THEN NULL ELSE {column} END AS {column}"


def sql_strip(expr: str) -> str:
    return f"nullif(trim({expr}, {_SQL_WS}), '')"


def _sql_source(name: str, columns: tuple[str, ...]) -> str:
    cols = ", ".join(sql_null_token(c) for c in columns)
    return f"{name}_src AS (SELECT {cols}, row_number() OVER () AS _ord FROM {name})"


_SQL_SECTION_CASE = "CASE section " + " ".join(
    f"WHEN {_sql_text(k)} THEN {_sql_text(v)}" for k, v in SECTION_LABELS.items()
) + " ELSE 'Other' END"

CLEAN_TABLES_SQL = (
    "WITH "
    + ",\n".join(_sql_source(name, cols) for name, cols in RAW_COLUMNS.items())
    + f""",
patent_first AS (
  SELECT * FROM (
    SELECT {sql_strip("patent_id")} AS patent_id, patent_id AS raw_id, patent_type, patent_date,
           patent_title,
           row_number() OVER (PARTITION BY {sql_strip("patent_id")} ORDER BY _ord) AS rn
    FROM patent_raw_src WHERE {sql_strip("patent_id")} IS NOT NULL) WHERE rn = 1),
abstract_first AS (
  SELECT patent_id AS raw_id, patent_abstract FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY _ord) AS rn
    FROM abstract_raw_src WHERE patent_id IS NOT NULL) WHERE rn = 1),
patents AS (
  SELECT p.patent_id,
         {sql_strip("coalesce(p.patent_title, 'Unknown')")} AS title,
         {sql_strip("a.patent_abstract")} AS abstract,
         CAST(try_strptime(p.patent_date, '%Y-%m-%d') AS DATE) AS filing_date,
         CAST(year(CAST(try_strptime(p.patent_date, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
         p.patent_type AS type
  FROM patent_first p LEFT JOIN abstract_first a ON p.raw_id = a.raw_id),
location_first AS (
  SELECT location_id, disambig_country FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY _ord) AS rn
    FROM location_raw_src WHERE location_id IS NOT NULL) WHERE rn = 1),
inventor_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inventor_id ORDER BY _ord) AS rn
    FROM inventor_raw_src WHERE inventor_id IS NOT NULL) WHERE rn = 1),
inventors AS (
  SELECT i.inventor_id,
         coalesce(nullif(trim(coalesce(trim(i.disambig_inventor_name_first, {_SQL_WS}), '') || ' ' ||
                              coalesce(trim(i.disambig_inventor_name_last, {_SQL_WS}), ''), {_SQL_WS}), ''),
                  'Unknown') AS name,
         coalesce(nullif(upper(trim(coalesce(l.disambig_country, 'Unknown'), {_SQL_WS})), ''), 'Unknown')
           AS country
  FROM inventor_first i LEFT JOIN location_first l ON i.location_id = l.location_id),
assignee_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY assignee_id ORDER BY _ord) AS rn
    FROM assignee_raw_src WHERE assignee_id IS NOT NULL) WHERE rn = 1),
companies AS (
  SELECT assignee_id AS company_id,
         coalesce({sql_strip("disambig_assignee_organization")},
                  nullif(trim(coalesce(trim(disambig_assignee_individual_name_first, {_SQL_WS}), '') || ' ' ||
                              coalesce(trim(disambig_assignee_individual_name_last, {_SQL_WS}), ''), {_SQL_WS}), ''),
                  'Unknown') AS name
  FROM assignee_first),
inventor_pair AS (
  SELECT DISTINCT patent_id AS raw_id, inventor_id FROM inventor_raw_src WHERE patent_id IS NOT NULL),
assignee_pair AS (
  SELECT DISTINCT patent_id AS raw_id, assignee_id AS company_id FROM assignee_raw_src
  WHERE patent_id IS NOT NULL),
relationships AS (
  SELECT {sql_strip("coalesce(i.raw_id, a.raw_id)")} AS patent_id, i.inventor_id, a.company_id
  FROM inventor_pair i FULL OUTER JOIN assignee_pair a ON i.raw_id = a.raw_id),
cpc_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY _ord) AS rn
    FROM cpc_raw_src WHERE lower(cpc_type) = 'inventional' AND patent_id IS NOT NULL) WHERE rn = 1),
categories AS (
  SELECT patent_id, section, {_SQL_SECTION_CASE} AS category, cpc_class, cpc_subclass
  FROM (SELECT patent_id, cpc_section AS section, cpc_class, cpc_subclass FROM cpc_first)),
inventor_links AS (
  SELECT DISTINCT patent_id, inventor_id FROM relationships
  WHERE inventor_id IS NOT NULL AND patent_id IS NOT NULL),
company_links AS (
  SELECT DISTINCT patent_id, company_id FROM relationships
  WHERE company_id IS NOT NULL AND patent_id IS NOT NULL),
inventor_counts AS (
  SELECT inventor_id, count(*) AS patent_count FROM inventor_links GROUP BY inventor_id),
company_counts AS (
  SELECT company_id, count(*) AS patent_count FROM company_links GROUP BY company_id),
yearly AS (
  SELECT year, count(*) AS patent_count FROM patents WHERE year IS NOT NULL GROUP BY year)
"""
)
