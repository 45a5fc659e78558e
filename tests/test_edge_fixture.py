"""A small hand-made set of raw extracts, written as tab-separated files, run
through cleaning and the analyses; expected answers are worked out by hand."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from grantlens.plans import categories, geography, rankings
from grantlens.plans.model import PatentData
from grantlens.sources.raw import read_extract

# Made-up rows for the test; '' is an empty field.
EXTRACTS = {
    "patent_raw": (
        ["patent_id", "patent_type", "patent_date", "patent_title", "wipo_kind"],
        [
            ["P1", "utility", "2015-03-03", "  Valve  ", "B1"],
            ["P1", "utility", "2016-01-05", "Duplicate", "B1"],
            ["P2", "design", "2018-06-12", "", "S1"],
            [" P3 ", "", "2019-02-30", "Pump", "B2"],
            ["P4", "plant", "2019-07-02", "Rose", "P3"],
            ["", "utility", "2019-01-01", "Orphan", "B2"],
        ],
    ),
    "abstract_raw": (["patent_id", "patent_abstract"], [["P1", " Seals. "], ["P3", "Moves fluid."]]),
    "location_raw": (
        ["location_id", "disambig_city", "disambig_country"],
        [["L1", "A", " us "], ["L1", "B", "CA"], ["L2", "C", "JP"], ["L3", "D", "NA"], ["L4", "E", " "]],
    ),
    "inventor_raw": (
        ["patent_id", "inventor_sequence", "inventor_id", "disambig_inventor_name_first",
         "disambig_inventor_name_last", "location_id"],
        [
            ["P1", "0", "I1", "Ada", "Lee", "L1"],
            ["P1", "1", "I2", "Bo", "", "L2"],
            ["P2", "0", "I1", "Ada", "Lee", "L2"],
            ["P2", "0", "I1", "Ada", "Lee", "L2"],
            ["P3", "0", "I3", "", "", "L3"],
            ["P3", "1", "I4", "Ada", "Lee", "L4"],
        ],
    ),
    "assignee_raw": (
        ["patent_id", "assignee_id", "disambig_assignee_organization",
         "disambig_assignee_individual_name_first", "disambig_assignee_individual_name_last", "assignee_type"],
        [
            ["P1", "C1", "Acme", "", "", "2"],
            ["P1", "C2", "", "Cy", "Ng", "4"],
            ["P2", "C1", "Acme", "", "", "2"],
            ["P4", "C3", "Acme", "", "", "2"],
        ],
    ),
    "cpc_raw": (
        ["patent_id", "cpc_section", "cpc_class", "cpc_subclass", "cpc_type"],
        [
            ["P1", "H", "H01", "H01L", "additional"],
            ["P1", "G", "G06", "G06F", "Inventional"],
            ["P1", "A", "A61", "A61K", "inventional"],
            ["P2", "G", "G06", "G06F", "inventional"],
            ["P3", "Z", "Z99", "Z99Z", "inventional"],
            ["P4", "", "", "", "inventional"],
        ],
    ),
}


@pytest.fixture(scope="module")
def edge_dir():
    folder = tempfile.mkdtemp(prefix="grantlens-edge-")
    for name, (header, rows) in EXTRACTS.items():
        with open(os.path.join(folder, f"{name}.tsv"), "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh, delimiter="\t", lineterminator="\n")
            writer.writerow(header)
            writer.writerows(rows)
    return folder


@pytest.fixture(scope="module")
def data(spark, edge_dir):
    return PatentData.read(spark, edge_dir)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_patents(data):
    got = rows(data.patents, "patent_id", "title", "abstract", F.col("filing_date").cast("string"), "year")
    assert got == [
        ("P1", "Valve", "Seals.", "2015-03-03", 2015),
        ("P2", "Unknown", None, "2018-06-12", 2018),
        ("P3", "Pump", None, None, None),
        ("P4", "Rose", None, "2019-07-02", 2019),
    ]


def test_inventors_companies(data):
    assert rows(data.inventors, "inventor_id", "name", "country") == [
        ("I1", "Ada Lee", "US"),
        ("I2", "Bo", "JP"),
        ("I3", "Unknown", "UNKNOWN"),
        ("I4", "Ada Lee", "Unknown"),
    ]
    assert rows(data.companies, "company_id", "name") == [("C1", "Acme"), ("C2", "Cy Ng"), ("C3", "Acme")]


def test_relationships_and_categories(data):
    def key(r):
        return tuple("" if v is None else v for v in r)

    got = sorted((tuple(r) for r in data.relationships.collect()), key=key)
    expected = [("P1", i, c) for i in ("I1", "I2") for c in ("C1", "C2")]
    expected += [("P2", "I1", "C1"), ("P3", "I3", None), ("P3", "I4", None), ("P4", None, "C3")]
    assert got == sorted(expected, key=key)
    cats = sorted((tuple(r) for r in data.categories.select("patent_id", "section", "category").collect()),
                  key=key)
    assert cats == [("P1", "G", "Physics"), ("P2", "G", "Physics"), ("P3", "Z", "Other"), ("P4", None, "Other")]


def test_rankings(data):
    assert [tuple(r) for r in rankings.top_inventors(data).collect()] == [
        ("Ada Lee", "US", 2), ("Bo", "JP", 1), ("Unknown", "UNKNOWN", 1), ("Ada Lee", "Unknown", 1),
    ]
    assert [tuple(r) for r in rankings.above_average_inventors(data).collect()] == [("Ada Lee", "US", 2, 1.25)]
    assert [tuple(r) for r in rankings.inventor_rankings(data).collect()] == [
        ("JP", "Bo", 1, 1, 2, 2), ("UNKNOWN", "Unknown", 1, 1, 2, 3), ("US", "Ada Lee", 2, 1, 1, 1),
    ]
    assert sorted(tuple(r) for r in rankings.top_companies_by_name(data).collect()) == [("Acme", 3), ("Cy Ng", 1)]
    assert rankings.patent_details(data).count() == 5
    assert rankings.patent_details(data).first()["patent_id"] == "P2"


def test_geography(data):
    assert [tuple(r) for r in geography.top_countries(data).collect()] == [
        ("US", 2, 66.67), ("JP", 1, 33.33), ("UNKNOWN", 1, 33.33),
    ]
    got = [(r.country, r.patents, r.share, r.rank) for r in geography.countries_with_other(data).collect()]
    assert got == [("US", 2, 50.0, 1), ("JP", 1, 25.0, 2), ("UNKNOWN", 1, 25.0, 3), ("Other", 0, 0.0, 9)]


def test_categories(data):
    assert [tuple(r) for r in categories.category_breakdown(data).collect()] == [
        ("G", "Physics", 2, 66.67), ("Z", "Other", 1, 33.33),
    ]
    assert [tuple(r) for r in categories.top_companies_by_category(data).collect()] == [
        ("Other", "Acme", 1), ("Physics", "Acme", 3), ("Physics", "Cy Ng", 2),
    ]
    assert [tuple(r) for r in categories.category_growth(data).collect()] == [
        ("Other", 0, 1, 100.0), ("Physics", 1, 1, 0.0),
    ]


def test_fallback_classification_without_cpc(spark, edge_dir):
    import shutil

    folder = tempfile.mkdtemp(prefix="grantlens-nocpc-")
    for name in EXTRACTS:
        if name != "cpc_raw":
            shutil.copy(os.path.join(edge_dir, f"{name}.tsv"), folder)
    data = PatentData.read(spark, folder)
    assert not data.has_cpc
    got = rows(data.categories, "patent_id", "section", "category")
    assert got == [("P1", "utility", "Utility"), ("P2", "design", "Design"), ("P3", "utility", "Utility"),
                   ("P4", "plant", "Plant")]


def test_tsv_reader_keeps_malformed_rows(spark):
    folder = tempfile.mkdtemp(prefix="grantlens-tsv-")
    # Made-up lines: an over-long row, a short row, a doubled quote, a quoted
    # line break and an invalid UTF-8 byte.
    lines = [
        b"patent_id\tpatent_abstract\n",
        b"A1\tfirst\textra\tcolumns\n",
        b"A2\n",
        b'A3\t"say ""hi"""\n',
        b'A4\t"two\nlines"\n',
        b"A5\tbad \xff byte\n",
    ]
    with open(os.path.join(folder, "abstract_raw.tsv"), "wb") as fh:
        fh.writelines(lines)
    df = read_extract(spark, folder, "abstract_raw")
    got = sorted((r.patent_id, r.patent_abstract) for r in df.collect())
    assert [g[0] for g in got] == ["A1", "A2", "A3", "A4", "A5"]
    assert dict(got)["A3"] == 'say "hi"'
    assert dict(got)["A4"] == "two\nlines"
    assert dict(got)["A2"] is None
    assert sorted(r._ord for r in df.collect()) == sorted(set(r._ord for r in df.collect()))
