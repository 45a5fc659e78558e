"""Co-inventor components against union-find, the section classifier's
held-out accuracy, and approximate counts against exact ones."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from grantlens.operators.graph import connected_components
from grantlens.plans import geography, network, section_model, trends
from grantlens.plans.model import PatentData


def union_find(vertices, pairs):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_components_match_union_find(spark, request, folder):
    data = PatentData.read(spark, request.getfixturevalue(folder))
    got = {r.inventor_id: r.component for r in network.coinventor_components(data).collect()}
    links = data.inventor_links.collect()
    by_patent = {}
    for r in links:
        by_patent.setdefault(r.patent_id, []).append(r.inventor_id)
    pairs = [(ids[0], other) for ids in by_patent.values() for other in ids[1:]]
    vertices = [r.inventor_id for r in data.inventors.select("inventor_id").collect()]
    assert got == union_find(vertices, pairs)


def test_components_on_a_long_chain(spark):
    n = 300
    vertices = spark.range(n).select(F.format_string("v%04d", "id").alias("id"))
    edges = spark.range(n - 1).select(
        F.format_string("v%04d", "id").alias("src"), F.format_string("v%04d", F.col("id") + 1).alias("dst")
    )
    got = connected_components(vertices, edges).collect()
    assert {r.component for r in got} == {"v0000"} and len(got) == n


def test_section_model_held_out_accuracy(spark, sf001):
    data = PatentData.read(spark, sf001)
    predictions = section_model.predict_section_from_text(data)
    summary = section_model.held_out_accuracy(data, predictions).first()
    assert summary.held_out > 100
    assert summary.accuracy >= 0.7
    assert predictions.count() == data.patents.count()
    assert predictions.where(F.col("predicted_section").isNull()).count() == 0
    assert {r[0] for r in predictions.select("predicted_section").distinct().collect()} <= set(section_model.SECTIONS)


def test_held_out_labels_are_not_used_for_training(spark, sf001):
    data = PatentData.read(spark, sf001)
    model = section_model.train_section_model(data)
    labelled = section_model.labelled_patents(data)
    trained_on = labelled.where(~section_model.is_held_out(F.col("patent_id"))).count()
    assert trained_on < labelled.count()
    classifier = next(stage for stage in model.stages if hasattr(stage, "numClasses"))
    assert classifier.numClasses <= len(section_model.SECTIONS)


def test_approx_country_counts_within_tolerance(spark, sf001):
    data = PatentData.read(spark, sf001)
    approx = {r.country: r.patents for r in geography.approx_country_counts(data).collect()}
    exact = {r.country: r.patents for r in geography.country_patent_counts(data).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] and approx[c] >= 1 for c in exact)


def test_approx_corpus_summary_within_tolerance(spark, sf001):
    got = trends.approx_corpus_summary(PatentData.read(spark, sf001)).first()
    con = duckdb.connect()
    from grantlens.schemas import WHITESPACE_CHARS

    ws = "'" + WHITESPACE_CHARS + "'"
    tokens = "('', 'NULL', 'N/A', 'NA', 'nan', 'NaN', 'None', 'null', 'n/a', '#N/A', '<NA>', '-nan', '-NaN')"
    exact_patents = con.execute(
        f"SELECT count(DISTINCT nullif(trim(patent_id, {ws}), '')) FROM '{sf001}/patent_raw.parquet' "
        f"WHERE patent_id NOT IN {tokens}"
    ).fetchone()[0]
    exact_inventors = con.execute(
        f"SELECT count(DISTINCT inventor_id) FROM '{sf001}/inventor_raw.parquet' WHERE inventor_id NOT IN {tokens}"
    ).fetchone()[0]
    assert abs(got.patents - exact_patents) <= 0.03 * exact_patents
    assert abs(got.inventors - exact_inventors) <= 0.03 * exact_inventors
