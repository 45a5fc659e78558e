"""Loads from published files, quarantined rows and company owners on small made-up tables."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from grantlens.plans import jobs, owners, quarantine
from grantlens.plans.model import PatentData
from grantlens.schemas import PUBLISHED_FILES, RAW_COLUMNS, published_files
from grantlens.sources.tables import TableStore

from .conftest import rows_of

# Made-up rows with padding, tabs, quotes and every kind of line break.
TEXT = ' A "b"\tc\nd\r\ne\rf　é '
ROWS = {
    "patent_raw": [("1", "utility", "2001-01-02", TEXT), (" 2 ", "design", "2001-13-01", None), ("1", "plant", "2009-01-06", "later"), ("NA", None, None, "x")],
    "abstract_raw": [("1", TEXT), ("9", "no patent"), (None, "no key")],
    "inventor_raw": [("1", "i", "Ada", "L", "x"), ("1", None, None, None, "gone"), ("9", "j", None, None, None)],
    "location_raw": [("x", "US"), (None, "DE")],
    "assignee_raw": [("1", "c", "Acme", None, None, "2"), ("\t", None, None, None, None, None)],
    "cpc_raw": [("1", "G", "G06", "G06F", "inventional"), ("7", "G", None, None, None)],
}


def write_files(folder) -> dict[str, str]:
    for name, rows in ROWS.items():
        with open(folder / PUBLISHED_FILES[name], "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, delimiter="\t", lineterminator="\n")
            writer.writerow(RAW_COLUMNS[name])
            writer.writerows(rows)
    return published_files(str(folder))


def test_published_files_load_unchanged(spark, tmp_path):
    files = write_files(tmp_path)
    jobs.load_published_files(spark, files, str(tmp_path / "out")).collect()
    stored = jobs.stored_data(spark, str(tmp_path / "out"))
    found = {r.patent_id: (r.title, r.abstract, r.year, r.type) for r in stored.patents.collect()}
    stripped = TEXT.strip()
    assert found == {"1": (stripped, stripped, 2001, "utility"), "2": ("Unknown", None, None, "design")}
    assert rows_of(stored.categories) == [("1", "G", "Physics", "G06", "G06F")]


def test_missing_files(spark, tmp_path):
    files = write_files(tmp_path)
    jobs.load_published_files(spark, files | {"cpc_raw": str(tmp_path / "absent.tsv")}, str(tmp_path / "types"))
    categories = jobs.stored_data(spark, str(tmp_path / "types")).categories
    assert {(r.patent_id, r.category) for r in categories.collect()} == {("1", "Utility"), ("2", "Design")}
    with pytest.raises(FileNotFoundError, match="absent_inventors.tsv"):
        jobs.load_published_files(spark, files | {"inventor_raw": str(tmp_path / "absent_inventors.tsv")}, str(tmp_path / "none"))
    with pytest.raises(FileNotFoundError, match="location_raw"):
        jobs.load_published_files(spark, {n: p for n, p in files.items() if n != "location_raw"}, str(tmp_path / "none"))
    assert TableStore(spark, str(tmp_path / "none")).current_run() is None


def test_bad_rows_keep_their_columns_and_all_reasons(spark, tmp_path):
    files = write_files(tmp_path)
    path = tmp_path / PUBLISHED_FILES["inventor_raw"]
    path.write_text(path.read_text().replace("location_id", "location_id\tnote", 1).replace("\tgone", "\tgone\tkept"))
    found = quarantine.quarantine_raw_rows(spark, "", str(tmp_path / "bad"), files).collect()
    assert {(r.table_name, r.reason): r.row_count for r in found} == {
        ("patent_raw", "missing_key"): 1, ("patent_raw", "bad_date"): 1,
        ("abstract_raw", "missing_key"): 1, ("abstract_raw", "unknown_patent"): 1,
        ("inventor_raw", "missing_entity"): 1, ("inventor_raw", "unknown_location"): 1, ("inventor_raw", "unknown_patent"): 1,
        ("location_raw", "missing_key"): 1,
        ("assignee_raw", "missing_key"): 1, ("assignee_raw", "missing_entity"): 1,
        ("cpc_raw", "unknown_patent"): 1,
    }
    stored = TableStore(spark, str(tmp_path / "bad")).read_parquet("inventor_raw").where("location_id = 'gone'").first()
    assert (stored.patent_id, stored.note, sorted(stored.reasons)) == ("1", "kept", ["missing_entity", "unknown_location"])


def test_owners(spark):
    names = [
        ("c1", "Acme, Inc."), ("c0", "ACME INC"), ("c2", "Acme Inc é"), ("c3", "Unknown"), ("c4", "unknown"), ("c5", "Unknown"),
        ("c6", "—"), ("c7", "..."), ("c8", None), ("c9", None),
    ]
    rows = [(f"p{i}", c, n, "A" if n is None else None, "Cme Inc" if n is None else None, i) for i, (c, n) in enumerate(names)]
    rows += [("p0 ", "c0", "other name", None, None, 20), (None, "c0", "x", None, None, 21)]
    rows += [(f"q{i % 50}", "c0", "x", None, None, 100 + i) for i in range(2000)]  # one company with most rows
    schema = "patent_id string, assignee_id string, disambig_assignee_organization string, " \
        "disambig_assignee_individual_name_first string, disambig_assignee_individual_name_last string, _ord long"
    data = PatentData(spark, extracts={"assignee_raw": spark.createDataFrame(rows, schema).withColumn("assignee_type", F.lit("2"))})
    found = {r.company_id: (r.owner_id, r.owner_name, r.owner_patents) for r in owners.unify_company_owners(data).collect()}
    assert found["c0"] == found["c1"] == ("c0", "ACME INC", 52)
    assert {c: found[c] for c in found if c > "c1"} == {
        c: (c, "A Cme Inc" if n is None else n, 1) for c, n in names if c > "c1"
    }
