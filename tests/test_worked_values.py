"""Analyses on small made-up tables whose results were worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grantlens.functions.numeric import signed_percent_label
from grantlens.plans import categories, clean, geography, jobs, rankings, trends
from grantlens.plans.model import PatentData

from .conftest import rows_of, same_rows

# Patents per year: a tie for the peak (2001, 2016), and no patent in 1997 or 2017.
PER_YEAR = {1995: 2, 1996: 1, 1998: 3, 1999: 1, 2000: 3, 2001: 4, 2016: 4, 2018: 1}


def tables(spark) -> PatentData:
    years = [year for year, n in PER_YEAR.items() for _ in range(n)]
    patents = [(f"p{i:02d}", f"Title {i}", year) for i, year in enumerate(years)]
    # i1 has 4 patents, i2 and i3 have 2 each, i4 one; i9 has no entity.
    links = {"i1": (0, 1, 2, 15), "i2": (0, 3), "i3": (4, 5), "i4": (6,), "i9": (7, 8, 9, 10, 11)}
    owners = {"c1": (0, 1, 2), "c2": (3, 4, 5), "c3": (6,)}
    owner = {p: c for c, numbers in owners.items() for p in numbers}
    bridge = [(f"p{p:02d}", i, owner.get(p)) for i, numbers in links.items() for p in numbers]
    return PatentData.from_tables(
        spark,
        {
            "patents": spark.createDataFrame(patents, "patent_id string, title string, year int"),
            "inventors": spark.createDataFrame(
                [("i1", "Ada", "US"), ("i2", "Bo", "DE"), ("i3", "Cy", "US"), ("i4", "Di", "FR")],
                "inventor_id string, name string, country string",
            ),
            "companies": spark.createDataFrame(
                [("c1", "Acme"), ("c2", "Bolt"), ("c3", "Coil")], "company_id string, name string"
            ),
            "relationships": spark.createDataFrame(bridge, "patent_id string, inventor_id string, company_id string"),
            "categories": spark.createDataFrame(
                [(p, "A" if i % 2 else "B") for i, (p, *_) in enumerate(patents)], "patent_id string, category string"
            ),
        },
    )


@pytest.fixture(scope="module")
def data(spark):
    return tables(spark)


def test_year_series(data):
    # 2001 and 2016 tie; the earlier one is the peak. 19 patents in 8 years; from 2 to 1.
    assert rows_of(trends.period_stats(data)) == [(2001, 4, 2, 19, -50.0)]
    assert rows_of(trends.recent_peak(data)) == [(2016, 4, 2018)]
    means = [r[2] for r in rows_of(trends.rolling_average(data))]
    assert means == [None, None, 2.0, 2.4, 3.0, 2.6, None, None]
    assert rows_of(trends.decade_averages(data)) == [("1990s", 1.75), ("2000s", 3.5), ("2010s", 2.5)]


def test_countries(data):
    # Patents: US 0 1 2 15 4 5, DE 0 3, FR 6.
    assert rows_of(geography.country_concentration(data)) == [("US", 6, 66.67, 100.0, "US · DE · FR", 3)]
    # One column for each decade from the 1970s to the 2020s.
    matrix = {r[0]: r[1:7] for r in rows_of(geography.country_decade_matrix(data))}
    assert matrix == {"US": (0, 0, 5, 0, 1, 0), "DE": (0, 0, 2, 0, 0, 0), "FR": (0, 0, 1, 0, 0, 0)}


def test_leaders_need_an_entity(data):
    # i9 has most patents but no row in inventors, so it takes nobody's place.
    assert rows_of(rankings.top_inventors(data, 2)) == [("Ada", "US", 4), ("Bo", "DE", 2)]
    cards = [(1, "Ada", "US", 4, 100), (2, "Bo", "DE", 2, 50), (3, "Cy", "US", 2, 50), (4, "Di", "FR", 1, 25)]
    assert rows_of(rankings.inventor_profiles(data)) == cards
    assert rows_of(rankings.company_shares(data)) == [("Acme", 3, 42.9), ("Bolt", 3, 42.9), ("Coil", 1, 14.3)]


def test_rankings_of_a_selection(data):
    ranked = [("DE", "Bo", 2, 1, 2, 2), ("FR", "Di", 1, 1, 3, 4), ("US", "Ada", 4, 1, 1, 1), ("US", "Cy", 2, 2, 2, 3)]
    assert rows_of(rankings.inventor_rankings(data)) == ranked
    assert rows_of(rankings.inventor_rankings(data, 3)) == ranked[:3]


def test_patent_details_newest_first(data):
    found = rows_of(rankings.patent_details(data, 3))
    assert found == [
        ("p06", "Title 6", 1999, "Di", "FR", "Coil"),
        ("p03", "Title 3", 1998, "Bo", "DE", "Bolt"),
        ("p04", "Title 4", 1998, "Cy", "US", "Bolt"),
    ]


def test_category_trends_and_team_sizes(data):
    found = rows_of(categories.category_trends(data))
    assert found[:4] == [(1995, "A", 1), (1995, "B", 1), (1996, "B", 1), (1998, "A", 2)]
    # p00 has two inventors, p01 one; p02 of 1996 has one.
    assert rows_of(trends.team_size_trends(data))[:2] == [(1995, 2, 1.5, 50.0), (1996, 1, 1.0, 100.0)]


def test_claims_and_withdrawn_grants(spark):
    grants = [
        ("1", "2001-01-02", "3", "0"),
        ("1", "2001-01-02", "99", "1"),  # a repeated grant: its first row counts
        ("2", "2001-01-09", "4", "1"),
        ("3", "2001-01-16", "11", "0"),
        ("4", "2001-01-23", "none", "0"),
        ("5", "2003-01-07", None, "0"),
    ]
    rows = [(p, "utility", d, "T", claims, withdrawn, i) for i, (p, d, claims, withdrawn) in enumerate(grants)]
    columns = "patent_id string, patent_type string, patent_date string, patent_title string, num_claims string, withdrawn string, _ord long"
    data = PatentData(spark, extracts={"patent_raw": spark.createDataFrame(rows, columns)})
    assert rows_of(trends.claims_per_year(data)) == [(2001, 4, 3, 6.0, 4.0), (2003, 1, 0, None, None)]
    assert rows_of(trends.withdrawn_share(data)) == [(2001, 4, 1, 0, 25.0), (2003, 1, 0, 0, 0.0)]


def test_decline_that_rounds_to_zero_keeps_its_minus(spark):
    labels = spark.createDataFrame([(-0.04,), (-0.0,), (0.0,), (-0.06,)], "g double").select(signed_percent_label(F.col("g")))
    assert rows_of(labels) == [("-0.0%",), ("-0.0%",), ("+0.0%",), ("-0.1%",)]


def test_percent_of_leader_is_cut_in_floating_point(spark):
    rows = [(f"p{i}", who) for who, n in (("a", 100), ("b", 29), ("c", 57)) for i in range(n)]
    inventors = spark.createDataFrame([(i, i, "DE") for i in "abc"], "inventor_id string, name string, country string")
    links = spark.createDataFrame(rows, "patent_id string, inventor_id string").withColumn("company_id", F.lit(None).cast("string"))
    data = PatentData.from_tables(spark, {"inventors": inventors, "relationships": links})
    found = [(r.name, r.pct_of_leader) for r in rankings.inventor_profiles(data).collect()]
    assert found == [("a", 100), ("c", int(57 / 100 * 100)), ("b", 28)]


def test_extracts_under_other_names(spark, tmp_path):
    header = {
        "g_patent.tsv": "patent_id\tpatent_type\tpatent_date\tpatent_title\n7\tutility\t2001-01-02\tLamp\n",
        "g_patent_abstract.tsv": "patent_id\tpatent_abstract\n7\tShines.\n",
        "g_inventor.tsv": "patent_id\tinventor_id\tdisambig_inventor_name_first\tdisambig_inventor_name_last\tlocation_id\n7\ti\tAda\tL\tx\n",
        "g_location.tsv": "location_id\tdisambig_country\nx\tUS\n",
        "g_assignee.tsv": "patent_id\tassignee_id\tassignee_type\tdisambig_assignee_organization\tdisambig_assignee_individual_name_first\tdisambig_assignee_individual_name_last\n7\tc\t2\tAcme\t\t\n",
    }
    for name, text in header.items():
        (tmp_path / name).write_text(text)
    extracts = ("patent_raw", "abstract_raw", "inventor_raw", "location_raw", "assignee_raw")
    data = PatentData.read(spark, str(tmp_path), files=dict(zip(extracts, header, strict=True)))
    assert rows_of(rankings.patent_details(data)) == [("7", "Lamp", 2001, "Ada L", "US", "Acme")]
    with pytest.raises(FileNotFoundError):
        PatentData.read(spark, str(tmp_path), files={"patent_raw": "absent.tsv"})


def test_capped_load_keeps_the_first_rows(spark, odd):
    data = PatentData.read(spark, odd)
    kept = jobs.capped_tables(data, 25)
    assert [kept[t].count() for t in ("patents", "inventors", "companies", "relationships")] == [25] * 4
    pairs = [clean.inventor_pairs(data.raw("inventor_raw"), True), clean.assignee_pairs(data.raw("assignee_raw"), True)]
    whole = pairs[0].join(pairs[1], "raw_id", "full_outer").orderBy("raw_id", "inventor_id_ord", "company_id_ord").limit(25)
    whole = whole.select(clean.stripped_patent_id().alias("patent_id"), "inventor_id", "company_id")
    assert same_rows(rows_of(kept["relationships"]), rows_of(whole))
