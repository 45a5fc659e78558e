"""Jobs over inputs that grow between runs, and inputs that lack something."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from grantlens.operators.graph import connected_components
from grantlens.plans import batches, jobs, section_model
from grantlens.plans.model import PatentData
from grantlens.sources.raw import read_extract
from tests.conftest import RAW_TABLES, rows_of, same_rows


@pytest.fixture
def growing(spark, odd, tmp_path):
    """Writes the source folder with a share of the grants and links."""

    def write(name: str, share: int) -> str:
        folder = str(tmp_path / name)
        for table in RAW_TABLES:
            df = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
            if table in ("patent_raw", "inventor_raw", "assignee_raw"):
                df = df.where(F.pmod(F.xxhash64("patent_id"), F.lit(10)) < share)
            df.coalesce(1).write.parquet(f"{folder}/{table}.parquet")
        return folder

    return write


@pytest.mark.parametrize("per_commit", [520, 5000])
def test_weekly_merge_picks_up_later_rows(spark, growing, tmp_path, per_commit):
    target = str(tmp_path / "target")
    first, second = growing("a", 4), growing("b", 10)
    before = rows_of(batches.merge_weekly_grants(spark, first, target, per_commit))
    after = rows_of(batches.merge_weekly_grants(spark, second, target, per_commit))
    assert set(before) <= set(after) and len(before) < len(after)
    wanted = PatentData.read(spark, second).patents.select("patent_id").collect()
    assert sorted(r[0] for r in after) == sorted(r.patent_id for r in wanted)


def test_link_merge_picks_up_later_rows(spark, growing, tmp_path):
    target = str(tmp_path / "target")
    batches.merge_link_batches(spark, growing("a", 4), target, batches=2)
    second = growing("b", 10)
    found = batches.merge_link_batches(spark, second, target, batches=2)
    assert same_rows(rows_of(found), rows_of(PatentData.read(spark, second).relationships))


def test_landed_extracts_keep_their_order(spark, odd, tmp_path):
    source = str(tmp_path / "source")
    raw = spark.read.parquet(os.path.join(odd, "patent_raw.parquet"))
    for part, share in (("a", "< 2"), ("b", ">= 2")):
        raw.where(f"pmod(xxhash64(patent_id, patent_title), 10) {share}").coalesce(1).write.mode("append").parquet(f"{source}/patent_raw.parquet")
    extract = read_extract(spark, source, "patent_raw")
    extract.repartition(3).write.parquet(str(tmp_path / "landed" / "patent_raw.parquet"))
    assert same_rows(rows_of(extract), rows_of(read_extract(spark, str(tmp_path / "landed"), "patent_raw")))


def test_split_reads_number_rows_in_file_order(spark, tmp_path):
    lines = ["patent_id\tpatent_type\tpatent_date\tpatent_title"] + [f"{i}\tutility\t2001-01-02\tt" for i in range(3000)]
    (tmp_path / "patent_raw.tsv").write_text("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_extract(spark, str(tmp_path), "patent_raw", multiline=False)
        assert read.rdd.getNumPartitions() > 2
        assert [int(r.patent_id) for r in read.orderBy("_ord").collect()] == list(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_long_chain_with_smallest_id_beside_the_largest(spark):
    chain = [*range(1, 300), 0]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    found = connected_components(spark.range(301), edges).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(300)} | {300: 300}


def test_sections_missing_from_training(spark, monkeypatch):
    rows = [(f"{s}{i}", f"word{s} common text{s}", s) for s in "ABCEY" for i in range(1, 10)]
    labelled = spark.createDataFrame(rows, "patent_id string, text string, section string")
    for sections in ("ABCEY", "E"):
        part = labelled.where(F.col("section").isin(list(sections)))
        monkeypatch.setattr(section_model, "labelled_patents", lambda data, part=part: part)
        found = section_model.train_section_model(None).transform(part).collect()
        assert all(r.predicted_section == r.section for r in found)


def test_refresh_stores_the_key_report(spark, odd, tmp_path):
    jobs.refresh_all(spark, odd, str(tmp_path))
    report = next(tmp_path.glob("tables/runs/*/key_report"))
    assert spark.read.parquet(str(report)).count() == 7
