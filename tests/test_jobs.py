"""Landing, loading, key checks, numbering, capped loads, exchange files and
reports."""

from __future__ import annotations

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from grantlens.plans import clean, jobs
from grantlens.plans.model import PatentData
from grantlens.sources.tables import TableStore

from .conftest import RAW_TABLES, duck_views, rows_of, same_rows


def test_land_raw_extracts(spark, sf001, tmp_path):
    counts = dict(jobs.land_raw_extracts(spark, sf001, str(tmp_path)).collect())
    con = duckdb.connect()
    for name in RAW_TABLES:
        assert counts[name] == con.execute(f"SELECT count(*) FROM '{sf001}/{name}.parquet'").fetchone()[0]
    landed = TableStore(spark, str(tmp_path)).read_parquet("patent_raw")
    assert landed.select("_ord").distinct().count() == counts["patent_raw"]
    assert {"patent_id", "patent_date", "num_claims", "withdrawn", "_ord"} <= set(landed.columns)


def test_missing_required_extract_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.land_raw_extracts(spark, str(tmp_path / "empty"), str(tmp_path / "out"))


def test_load_is_rerunnable_and_identical(spark, sf001, tmp_path):
    target = str(tmp_path / "clean")
    first = dict(jobs.load_clean_tables(spark, sf001, target).collect())
    store = TableStore(spark, target)
    before = {t: rows_of(store.read_parquet(t)) for t in jobs.TABLE_ORDER}
    second = dict(jobs.load_clean_tables(spark, sf001, target).collect())
    after = {t: rows_of(store.read_parquet(t)) for t in jobs.TABLE_ORDER}
    assert first == second
    assert all(same_rows(before[t], after[t]) for t in jobs.TABLE_ORDER)
    assert len(store.committed_runs()) == 2


def test_stopped_load_leaves_previous_tables(spark, sf001, tmp_path):
    target = str(tmp_path / "clean")
    jobs.load_clean_tables(spark, sf001, target).collect()
    store = TableStore(spark, target)
    current = store.current_run()
    run = store.new_run()  # a run that writes one table and stops before its commit
    run.write_parquet("patents", spark.range(1).select(F.lit("X").alias("patent_id")))
    assert store.current_run() == current
    assert store.read_parquet("patents").count() > 1


def test_repeated_key_fails_load(spark, sf001, tmp_path):
    data = PatentData.read(spark, sf001)
    tables = jobs.clean_tables(data)
    tables["companies"] = tables["companies"].unionByName(tables["companies"].limit(1))
    with pytest.raises(jobs.KeyViolation):
        jobs._fail_on_repeated_keys(tables)


def test_check_keys_matches_sql(spark, sf001):
    got = {(r.table_name, r.check): r.violations for r in jobs.check_keys(PatentData.read(spark, sf001)).collect()}
    con = duck_views(sf001)
    prelude = clean.CLEAN_TABLES_SQL
    assert len(got) == 7
    for col, entity, key in (("patent_id", "patents", "patent_id"), ("inventor_id", "inventors", "inventor_id"),
                             ("company_id", "companies", "company_id")):
        expected = con.execute(
            prelude + f" SELECT count(*) FROM relationships r WHERE r.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {entity} e WHERE e.{key} = r.{col})"
        ).fetchone()[0]
        assert got[("relationships", f"orphan_{col}")] == expected
    assert all(v == 0 for (t, c), v in got.items() if c == "duplicate_key")


def test_number_relationships(spark, sf001):
    numbered = jobs.number_relationships(PatentData.read(spark, sf001))
    got = [tuple(r) for r in numbered.orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(1, len(got) + 1))

    def key(r):
        return tuple((v is not None, v or "") for v in r[1:])

    assert [key(r) for r in got] == sorted(key(r) for r in got)


def test_capped_load_keeps_first_rows(spark, sf001, tmp_path):
    n = 700
    target = str(tmp_path / "capped")
    counts = dict(jobs.capped_load(spark, sf001, target, n=n).collect())
    data = PatentData.read(spark, sf001)
    full = jobs.clean_tables(data)
    assert counts == {t: min(n, full[t].count()) for t in ("patents", "inventors", "companies", "relationships")}
    store = TableStore(spark, target)
    # Brute force: the first n patents by position of their kept raw row.
    ordered = clean.clean_patents(data.raw("patent_raw"), data.raw("abstract_raw"), keep_order=True)
    expected = [r.patent_id for r in ordered.orderBy("_ord").limit(n).collect()]
    assert sorted(r.patent_id for r in store.read_parquet("patents").collect()) == sorted(expected)
    assert store.read_parquet("categories").count() == full["categories"].count()


def test_csv_round_trip_is_lossless(spark, sf001, tmp_path):
    back = jobs.clean_csv_round_trip(spark, sf001, str(tmp_path / "csv"))
    patents = PatentData.read(spark, sf001).patents.withColumn("filing_date", F.col("filing_date").cast("string"))
    assert same_rows(rows_of(back), rows_of(patents))


def test_csv_round_trip_awkward_text(spark, tmp_path):
    from grantlens.sources.sinks import read_table_csv, write_table_csv

    # Made-up titles with quotes, commas, tabs, line breaks, padding and non-ASCII.
    titles = ['say "hi", then', "tab\there", "two\nlines", "  padded  ", "Ünïcødé — ✓", "crlf\r\nend", None]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "patent_id string, title string")
    path = str(tmp_path / "t.csv")
    write_table_csv(df, path)
    back = read_table_csv(spark, path, ["patent_id", "title"])
    assert sorted(rows_of(back)) == sorted(rows_of(df))


def test_patent_report_document_and_files(spark, sf001, tmp_path):
    target = str(tmp_path / "report")
    data = PatentData.read(spark, sf001)
    store = TableStore(spark, target)
    run = store.new_run()
    doc = jobs.write_patent_report(data, run)
    run.commit()
    row = doc.first()
    assert row.total_patents == data.patents.count()
    assert [r.rank for r in row.top_inventors] == list(range(1, 21))
    folder = store.path("patent_report.json")
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder))
                   if f.startswith("part-"))
    parsed = json.loads(text)
    assert parsed["total_patents"] == row.total_patents
    assert [x["name"] for x in parsed["top_inventors"]] == [r.name for r in row.top_inventors]
    assert "\n  " in text
    from grantlens.plans import geography, rankings, trends

    assert [(r.name, r.country, r.patent_count) for r in row.top_inventors] == [
        tuple(r) for r in rankings.top_inventors(data).collect()
    ]
    assert [(r.name, r.patent_count) for r in row.top_companies] == [tuple(r) for r in rankings.top_companies(data).collect()]
    assert [tuple(r) for r in row.top_countries] == [tuple(r) for r in geography.top_countries(data).collect()]
    assert [tuple(r) for r in row.yearly_trends] == [tuple(r) for r in trends.yearly_trends(data).collect()]
    csv_rows = spark.read.option("header", True).csv(store.path("top_inventors.csv")).collect()
    assert [(r.name, int(r.patent_count)) for r in csv_rows] == [(r.name, r.patent_count) for r in row.top_inventors]


def test_category_report_counts(spark, sf001, tmp_path):
    counts = dict(jobs.run_category_report(spark, sf001).collect())
    assert set(counts) == {"category_breakdown", "category_trends", "top_companies_by_category", "category_growth"}
    assert counts["top_companies_by_category"] == 20


def test_refresh_all(spark, sf001, tmp_path):
    target = str(tmp_path / "refresh")
    first = dict(jobs.refresh_all(spark, sf001, target).collect())
    second = dict(jobs.refresh_all(spark, sf001, target).collect())
    assert first == second
    assert len(first) == 13 and first["patent_report.json"] == 1
    assert first["top_inventors.csv"] == 20


def test_clean_csv_tables_read_back_typed(spark, sf001, tmp_path):
    from grantlens.schemas import CLEAN_SCHEMAS
    from grantlens.sources.sinks import read_clean_csv_tables, write_table_csv

    data = PatentData.read(spark, sf001)
    tables = jobs.clean_tables(data)
    folder = str(tmp_path / "exchange")
    for name in ("patents", "companies"):
        write_table_csv(tables[name], f"{folder}/{name}.csv")
    back = read_clean_csv_tables(spark, folder, CLEAN_SCHEMAS)
    assert same_rows(rows_of(back["patents"]), rows_of(tables["patents"]))
    assert back["patents"].schema == CLEAN_SCHEMAS["patents"] or back["patents"].dtypes == tables["patents"].dtypes
    assert back["inventors"].count() == 0 and back["inventors"].columns == ["inventor_id", "name", "country"]


def test_parameterised_sql_over_views(spark, sf001):
    data = PatentData.read(spark, sf001)
    data.register_views(prefix="t_")
    got = spark.sql("SELECT count(*) FROM t_patents WHERE year >= :y", args={"y": 2015}).first()[0]
    assert got == data.patents.where(F.col("year") >= 2015).count()
