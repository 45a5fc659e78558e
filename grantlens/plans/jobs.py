"""Batch jobs: land raw extracts, load and check clean tables, number the
bridge, capped test loads, CSV exchange, reports and the full refresh.

Jobs write through ``TableStore`` (``grantlens.sources.tables``): every run
writes fresh folders and publishes them with one commit marker, so a stopped
run leaves the previous outputs in place and a rerun publishes identical ones.
The ``run_*`` functions write under the session's shared work folder
(``spark.checkpoint.dir``), in a folder named after the job and the source.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import global_position, with_position
from grantlens.plans import categories as cat
from grantlens.plans import clean, geography, rankings, trends
from grantlens.plans.model import PatentData
from grantlens.schemas import CLEAN_SCHEMAS, OPTIONAL_EXTRACTS, ORDER_COL, PRIMARY_KEYS, RAW_COLUMNS
from grantlens.sources.fs import work_dir
from grantlens.sources.raw import read_extract
from grantlens.sources.sinks import read_table_csv, write_json_document, write_result_csv, write_table_csv
from grantlens.sources.tables import StoreRun, TableStore

TABLE_ORDER = ("patents", "inventors", "companies", "relationships", "categories")


class KeyViolation(RuntimeError):
    """A clean table has a repeated primary key."""


def job_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """Output folder of ``job`` for one source under the shared work folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/grantlens/{job}/{digest}"


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMAS[table].fields])


def clean_tables(data: PatentData) -> dict[str, DataFrame]:
    """The five clean tables with their fixed schemas."""
    return {
        "patents": _conform(data.patents, "patents"),
        "inventors": _conform(data.inventors, "inventors"),
        "companies": _conform(data.companies, "companies"),
        "relationships": _conform(data.relationships, "relationships"),
        "categories": _conform(data.categories, "categories"),
    }


def _row_counts(spark: SparkSession, frames: dict[str, DataFrame], key: str = "table_name") -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(key), "row_count")
             for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


# Landing ------------------------------------------------------------------


def land_raw_extracts(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Land each raw extract as a Parquet table of its documented columns (by
    name, as text) with null tokens mapped and ``_ord`` kept. A missing required extract fails the job;
    a missing ``cpc_raw`` is skipped. Returns (table_name, row_count)."""
    extracts = {name: read_extract(spark, source_dir, name, keep_extra=True) for name in RAW_COLUMNS}
    run = TableStore(spark, target).new_run()
    landed = {name: run.write_parquet(name, df) for name, df in extracts.items() if df is not None}
    run.commit()
    return _row_counts(spark, landed)


# Clean tables -------------------------------------------------------------


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check, violations): repeated primary keys of patents,
    inventors, companies and categories, and bridge ids without an entity."""
    checks = []
    for table, key in PRIMARY_KEYS.items():
        repeated = tables[table].groupBy(key).count().where(F.col("count") > 1)
        checks.append(
            repeated.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check"), "violations"
            )
        )
    rel = tables["relationships"]
    for col, entity, key in (
        ("patent_id", "patents", "patent_id"),
        ("inventor_id", "inventors", "inventor_id"),
        ("company_id", "companies", "company_id"),
    ):
        keys = tables[entity].select(F.col(key).alias(col)).distinct()
        orphans = rel.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        checks.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit("relationships").alias("table_name"), F.lit(f"orphan_{col}").alias("check"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, checks)


def check_keys(data: PatentData) -> DataFrame:
    """Key report over the clean tables of ``data`` (seven rows)."""
    return key_violations(clean_tables(data))


def _fail_on_repeated_keys(tables: dict[str, DataFrame], report: DataFrame | None = None) -> None:
    report = key_violations(tables) if report is None else report
    bad = report.where((F.col("check") == "duplicate_key") & (F.col("violations") > 0)).collect()  # at most four rows
    if bad:
        detail = ", ".join(f"{r.table_name}: {r.violations}" for r in bad)
        raise KeyViolation(f"repeated primary keys ({detail})")


def _write_tables(run: StoreRun, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables as concurrent Spark jobs (they are independent), so
    small tables do not leave the cluster idle while a large one runs."""
    names = [name for name in TABLE_ORDER if name in tables]
    return concurrently({name: (lambda name=name: run.write_parquet(name, tables[name])) for name in names})


def concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from a small thread pool; results by name.
    The first failure is raised after all tasks end."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(8, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: futures[name].result() for name in tasks}


def load_clean_tables(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Build the five clean tables, fail on a repeated primary key, publish
    them together. Returns (table_name, row_count)."""
    data = PatentData.read(spark, source_dir)
    run = TableStore(spark, target).new_run()
    written = _write_tables(run, clean_tables(data))
    _fail_on_repeated_keys(written)
    run.commit()
    return _row_counts(spark, written)


def load_published_files(spark: SparkSession, files: dict[str, str], target: str) -> DataFrame:
    """Build the five clean tables from files where they lie, under any names: ``files`` maps
    extract names to paths (``schemas.published_files`` gives the usual ones). A missing
    required file fails the job by name; without ``cpc_raw`` the grant types classify.

    The files are read in parallel, all at the same time, and landed as Parquet for the
    tables to be built from. Returns (table_name, row_count)."""
    for name in RAW_COLUMNS:
        if name not in OPTIONAL_EXTRACTS and name not in files:
            raise FileNotFoundError(f"no file is given for {name!r}")
    extracts = {name: read_extract(spark, "", name, files=files) for name in RAW_COLUMNS}
    run = TableStore(spark, target).new_run()
    landed = concurrently(
        {n: (lambda n=n, df=df: run.write_parquet(n, df)) for n, df in extracts.items() if df is not None}
    )
    written = _write_tables(run, clean_tables(PatentData(spark, extracts={**extracts, **landed})))
    _fail_on_repeated_keys(written)
    run.commit()
    return _row_counts(spark, written)


def stored_data(spark: SparkSession, target: str) -> PatentData:
    """The committed clean tables of a load as ``PatentData``."""
    store = TableStore(spark, target)
    return PatentData.from_tables(spark, {name: store.read_parquet(name) for name in TABLE_ORDER})


def number_relationships(data: PatentData) -> DataFrame:
    """The bridge with a surrogate id 1..n in ascending (patent_id,
    inventor_id, company_id), nulls first; equal rows get consecutive ids."""
    order = [F.asc_nulls_first(c) for c in ("patent_id", "inventor_id", "company_id")]
    numbered = global_position(data.relationships, order, "id")
    return numbered.select(F.col("id").cast("long").alias("id"), "patent_id", "inventor_id", "company_id")


def capped_tables(data: PatentData, n: int = 500_000) -> dict[str, DataFrame]:
    """The clean tables with patents, inventors, companies and relationships
    each cut to their first ``n`` rows on their own; categories uncapped.

    Entities keep the rows whose source raw row came first; the bridge keeps
    the first rows by raw patent id, inventor pair position, assignee pair
    position. The cut-offs are found on the order columns alone, and only rows
    before them are built; a raw patent id has a bridge row at least, so the first
    ``n`` ids hold the first ``n`` rows.
    """
    patents = clean.clean_patents(data.raw("patent_raw"), data.raw("abstract_raw"), keep_order=True)
    inventors = clean.clean_inventors(data.raw("inventor_raw"), data.raw("location_raw"), keep_order=True)
    companies = clean.clean_companies(data.raw("assignee_raw"), keep_order=True)
    inv = clean.inventor_pairs(data.raw("inventor_raw"), with_order=True)
    asg = clean.assignee_pairs(data.raw("assignee_raw"), with_order=True)
    bridge_order = [F.asc("raw_id"), F.asc_nulls_first("inventor_id_ord"), F.asc_nulls_first("company_id_ord")]

    def last_kept(df: DataFrame, column: str) -> DataFrame:
        placed = global_position(df.select(column), [F.asc(column)], "_pos")
        return F.broadcast(placed.where(F.col("_pos") <= n).agg(F.max(column).alias("_last")))

    def cap(df: DataFrame) -> DataFrame:
        return df.crossJoin(last_kept(df, ORDER_COL)).where(F.col(ORDER_COL) <= F.col("_last"))

    last_id = last_kept(inv.select("raw_id").union(asg.select("raw_id")).distinct(), "raw_id")
    sides = [side.crossJoin(last_id).where(F.col("raw_id") <= F.col("_last")).drop("_last") for side in (inv, asg)]
    bridge = global_position(sides[0].join(sides[1], "raw_id", "full_outer"), bridge_order, "_pos")
    relationships = bridge.where(F.col("_pos") <= n).select(
        clean.stripped_patent_id().alias("patent_id"), "inventor_id", "company_id"
    )
    return {
        "patents": _conform(cap(patents), "patents"),
        "inventors": _conform(cap(inventors), "inventors"),
        "companies": _conform(cap(companies), "companies"),
        "relationships": _conform(relationships, "relationships"),
        "categories": _conform(data.categories, "categories"),
    }


def capped_load(spark: SparkSession, source_dir: str, target: str, n: int = 500_000) -> DataFrame:
    """Quick test load: ``capped_tables`` written and published like a full
    load. Returns (table_name, row_count) for the four capped tables."""
    data = PatentData.read(spark, source_dir)
    run = TableStore(spark, target).new_run()
    written = _write_tables(run, capped_tables(data, n))
    run.commit()
    return _row_counts(spark, {k: v for k, v in written.items() if k != "categories"})


def clean_csv_round_trip(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Write the five clean tables as CSV exchange files, read them back by
    column name and return the patents table as read (filing_date as text,
    year parsed as an integer, null when unparsable)."""
    data = PatentData.read(spark, source_dir)
    run = TableStore(spark, target).new_run()
    for name, df in clean_tables(data).items():
        run.write(f"{name}.csv", lambda p, df=df: write_table_csv(df, p))
    run.commit()
    back = read_table_csv(spark, run.written["patents.csv"], [f.name for f in CLEAN_SCHEMAS["patents"].fields])
    return back.withColumn("year", F.col("year").try_cast("double").try_cast("int"))


# Reports ------------------------------------------------------------------


def _as_array(df: DataFrame, name: str, position: str, fields: list[str], with_rank: bool) -> DataFrame:
    """Collapse a bounded, positioned frame (a top-k or a per-year series) into
    a one-row frame holding an array of structs in position order."""
    items = [F.col(position).cast("int").alias("rank")] if with_rank else []
    items += [F.col(f) for f in fields]
    ordered = F.sort_array(F.collect_list(F.struct(F.col(position).alias("_p"), F.struct(*items).alias("_v"))))
    return df.agg(F.transform(ordered, lambda s: s["_v"]).alias(name))


def patent_report_frames(data: PatentData) -> dict[str, DataFrame]:
    """The report sections as ordered frames with a position column."""
    inv = with_position(
        rankings.top_inventor_rows(data, 20), [F.desc("patent_count"), F.asc("inventor_id")], "_pos"
    )
    com = with_position(
        rankings.top_company_rows(data, 20), [F.desc("patent_count"), F.asc("company_id")], "_pos"
    )
    cty = with_position(geography.top_countries(data, 20), [F.desc("patent_count"), F.asc("country")], "_pos")
    yrs = trends.yearly_trends(data).withColumn("_pos", F.col("year"))
    return {"top_inventors": inv, "top_companies": com, "top_countries": cty, "yearly_trends": yrs}


def patent_report(data: PatentData) -> DataFrame:
    """One row: total patents and the four ranked sections as arrays."""
    frames = patent_report_frames(data)
    total = data.patents.agg(F.count(F.lit(1)).alias("total_patents"))
    parts = [
        _as_array(frames["top_inventors"], "top_inventors", "_pos", ["name", "country", "patent_count"], True),
        _as_array(frames["top_companies"], "top_companies", "_pos", ["name", "patent_count"], True),
        _as_array(frames["top_countries"], "top_countries", "_pos", ["country", "patent_count", "share_pct"], False),
        _as_array(frames["yearly_trends"], "yearly_trends", "_pos", ["year", "patent_count"], False),
    ]
    # One-row frames only.
    return reduce(lambda a, b: a.crossJoin(b), parts, total)


_REPORT_FILES = {
    "top_inventors.csv": ("top_inventors", ["name", "country", "patent_count"]),
    "top_companies.csv": ("top_companies", ["name", "patent_count"]),
    "country_trends.csv": ("top_countries", ["country", "patent_count", "share_pct"]),
    "yearly_trends.csv": ("yearly_trends", ["year", "patent_count"]),
}


def write_patent_report(data: PatentData, run: StoreRun) -> DataFrame:
    """Write the JSON document, then the four result CSV files from the
    document as written (each section is computed once). Returns the document
    as stored."""
    doc = patent_report(data)
    path = run.write("patent_report.json", lambda p: write_json_document(doc, p))
    stored = data.spark.read.schema(doc.schema).option("multiLine", "true").json(path)
    writes = {}
    for file_name, (section, fields) in _REPORT_FILES.items():
        items = stored.select(F.posexplode(section).alias("_pos", "_item"))
        rows = items.select("_pos", *[F.col(f"_item.{f}").alias(f) for f in fields])
        ordered = rows.coalesce(1).sortWithinPartitions("_pos").drop("_pos")
        writes[file_name] = lambda name=file_name, df=ordered: run.write(name, lambda p: write_result_csv(df, p))
    concurrently(writes)
    return stored


CATEGORY_RESULTS = {
    "category_breakdown": "category_summary.csv",
    "category_trends": "category_trends.csv",
    "top_companies_by_category": None,
    "category_growth": "emerging_tech_growth.csv",
}


def write_category_report(data: PatentData, run: StoreRun) -> DataFrame:
    """Classify once (written into ``run`` and read back), compute the four
    category results from that one classification and write three CSV files.
    Returns (result_name, row_count)."""
    categories = run.write_parquet("categories_used", _conform(data.categories, "categories"))
    results = {
        "category_breakdown": cat.category_breakdown(data, categories),
        "category_trends": cat.category_trends(data, categories),
        "top_companies_by_category": cat.top_companies_by_category(data, categories),
        "category_growth": cat.category_growth(data, categories),
    }
    concurrently(
        {
            file_name: (lambda file_name=file_name, df=results[name]: run.write(file_name, lambda p: write_result_csv(df, p)))
            for name, file_name in CATEGORY_RESULTS.items()
            if file_name
        }
    )
    return _row_counts(data.spark, results, key="result_name")


def _csv_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", "true").option("multiLine", "true").csv(path)


def refresh_all(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Load the clean tables, check keys (the full report is stored as
    ``key_report`` beside the tables; a repeated key stops the run), then write both reports from the loaded tables. Returns (artifact, row_count)."""
    store = TableStore(spark, f"{target}/tables")
    data = PatentData.read(spark, source_dir)
    run = store.new_run()
    written = _write_tables(run, clean_tables(data))
    _fail_on_repeated_keys(written, run.write_parquet("key_report", key_violations(written)))
    run.commit()
    loaded = PatentData.from_tables(spark, written)
    reports = TableStore(spark, f"{target}/reports").new_run()
    write_patent_report(loaded, reports)
    write_category_report(loaded, reports)
    reports.commit()
    frames = dict(written)
    for name in ("top_inventors.csv", "top_companies.csv", "country_trends.csv", "yearly_trends.csv",
                 "category_summary.csv", "category_trends.csv", "emerging_tech_growth.csv"):
        frames[name] = _csv_rows(spark, reports.written[name])
    result = _row_counts(spark, frames, key="artifact")
    json_row = spark.range(1).select(F.lit("patent_report.json").alias("artifact"), F.lit(1).cast("long").alias("row_count"))
    return result.unionByName(json_row)


# Entry points taking (spark, source folder) -------------------------------


def _publish_table(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write one clean table by full replacement and return it as stored."""
    run = TableStore(spark, job_folder(spark, name, source_dir)).new_run()
    stored = run.write_parquet(name, _conform(df, "categories" if name.startswith("categories") else name))
    run.commit()
    return stored


def run_clean_patents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_table(spark, source_dir, "patents", PatentData.read(spark, source_dir).patents)


def run_clean_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_table(spark, source_dir, "inventors", PatentData.read(spark, source_dir).inventors)


def run_clean_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_table(spark, source_dir, "companies", PatentData.read(spark, source_dir).companies)


def run_clean_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_table(spark, source_dir, "relationships", PatentData.read(spark, source_dir).relationships)


def run_classify_primary_cpc(spark: SparkSession, source_dir: str) -> DataFrame:
    cpc = read_extract(spark, source_dir, "cpc_raw", optional=False)
    return _publish_table(spark, source_dir, "categories", clean.classify_primary_cpc(cpc))


def run_classify_by_patent_type(spark: SparkSession, source_dir: str) -> DataFrame:
    patents = PatentData.read(spark, source_dir).patents
    return _publish_table(spark, source_dir, "categories_by_type", clean.classify_by_patent_type(patents))


def run_land_raw_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return land_raw_extracts(spark, source_dir, job_folder(spark, "landed", source_dir))


def run_load_clean_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_clean_tables(spark, source_dir, job_folder(spark, "clean", source_dir))


def run_check_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_keys(PatentData.read(spark, source_dir))


def run_number_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return number_relationships(PatentData.read(spark, source_dir))


def run_capped_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return capped_load(spark, source_dir, job_folder(spark, "capped", source_dir))


def run_clean_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_csv_round_trip(spark, source_dir, job_folder(spark, "exchange", source_dir))


def run_patent_report(spark: SparkSession, source_dir: str) -> DataFrame:
    data = PatentData.read(spark, source_dir)
    run = TableStore(spark, job_folder(spark, "patent_report", source_dir)).new_run()
    doc = write_patent_report(data, run)
    run.commit()
    return doc


def run_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    data = PatentData.read(spark, source_dir)
    run = TableStore(spark, job_folder(spark, "category_report", source_dir)).new_run()
    counts = write_category_report(data, run)
    run.commit()
    return counts


def run_refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_all(spark, source_dir, job_folder(spark, "refresh", source_dir))


# Reference SQL (DuckDB dialect, views named like the raw extracts) -----------


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}) AS q)"


CLEAN_PATENTS_SQL = clean.CLEAN_TABLES_SQL + " SELECT * FROM patents"
CLEAN_INVENTORS_SQL = clean.CLEAN_TABLES_SQL + " SELECT * FROM inventors"
CLEAN_COMPANIES_SQL = clean.CLEAN_TABLES_SQL + " SELECT * FROM companies"
CLEAN_RELATIONSHIPS_SQL = clean.CLEAN_TABLES_SQL + " SELECT * FROM relationships"
CLASSIFY_PRIMARY_CPC_SQL = clean.CLEAN_TABLES_SQL + " SELECT * FROM categories"
CLASSIFY_BY_PATENT_TYPE_SQL = clean.CLEAN_TABLES_SQL + """
SELECT patent_id, coalesce(nullif(type, ''), 'utility') AS section,
       (SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ')
        FROM (SELECT unnest(string_split(coalesce(nullif(type, ''), 'utility'), ' ')) AS w)) AS category,
       coalesce(nullif(type, ''), 'utility') AS cpc_class, coalesce(nullif(type, ''), 'utility') AS cpc_subclass
FROM patents
"""

LAND_RAW_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_COLUMNS
)

LOAD_CLEAN_TABLES_SQL = clean.CLEAN_TABLES_SQL + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLE_ORDER
)

CAPPED_LOAD_SQL = clean.CLEAN_TABLES_SQL + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, least(count(*), 500000) AS row_count FROM {t}"
    for t in ("patents", "inventors", "companies", "relationships")
)

CHECK_KEYS_SQL = clean.CLEAN_TABLES_SQL + " " + " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, 'duplicate_key' AS check, "
        f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS violations"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT 'relationships', 'orphan_{c}', (SELECT count(*) FROM relationships r WHERE r.{c} IS NOT NULL "
        f"AND r.{c} NOT IN (SELECT {k} FROM {e} WHERE {k} IS NOT NULL))"
        for c, e, k in (
            ("patent_id", "patents", "patent_id"),
            ("inventor_id", "inventors", "inventor_id"),
            ("company_id", "companies", "company_id"),
        )
    ]
)

NUMBER_RELATIONSHIPS_SQL = clean.CLEAN_TABLES_SQL + """
SELECT row_number() OVER (ORDER BY patent_id NULLS FIRST, inventor_id NULLS FIRST, company_id NULLS FIRST)
         AS id, patent_id, inventor_id, company_id
FROM relationships
"""

CLEAN_CSV_ROUND_TRIP_SQL = clean.CLEAN_TABLES_SQL + """
SELECT patent_id, title, abstract, strftime(filing_date, '%Y-%m-%d') AS filing_date, year, type FROM patents
"""

CATEGORY_REPORT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', {_count_of(sql)})"
    for name, sql in (
        ("category_breakdown", cat.CATEGORY_BREAKDOWN_SQL),
        ("category_trends", cat.CATEGORY_TRENDS_SQL),
        ("top_companies_by_category", cat.TOP_COMPANIES_BY_CATEGORY_SQL),
        ("category_growth", cat.CATEGORY_GROWTH_SQL),
    )
) + ") AS t(result_name, row_count)"

REFRESH_ALL_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{t}', {_count_of(clean.CLEAN_TABLES_SQL + ' SELECT * FROM ' + t)})" for t in TABLE_ORDER]
    + [
        f"('{name}', {_count_of(sql)})"
        for name, sql in (
            ("top_inventors.csv", rankings.TOP_INVENTORS_SQL),
            ("top_companies.csv", rankings.TOP_COMPANIES_SQL),
            ("country_trends.csv", geography.TOP_COUNTRIES_SQL),
            ("yearly_trends.csv", trends.YEARLY_TRENDS_SQL),
            ("category_summary.csv", cat.CATEGORY_BREAKDOWN_SQL),
            ("category_trends.csv", cat.CATEGORY_TRENDS_SQL),
            ("emerging_tech_growth.csv", cat.CATEGORY_GROWTH_SQL),
        )
    ]
    + ["('patent_report.json', 1)"]
) + ") AS t(artifact, row_count)"
