"""Streaming jobs equal their batch counterparts, across several arriving
files and across restarts from the checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantlens.plans import batches, trends
from grantlens.plans.model import PatentData
from grantlens.streaming import links, patents

from .conftest import rows_of, same_rows


def split_extract(source: str, name: str, folder: str, parts: int, upto: int | None = None) -> None:
    """Write ``name`` as ``parts`` consecutive part files (file order kept);
    only the first ``upto`` parts when given."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    out = os.path.join(folder, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:05d}.parquet"))


@pytest.fixture()
def arriving(tmp_path, sf001):
    """A source folder whose extracts arrive as three files each; only two
    are present at first."""
    folder = str(tmp_path / "source")
    for name in ("patent_raw", "inventor_raw", "assignee_raw"):
        split_extract(sf001, name, folder, 3, upto=2)
    for name in ("abstract_raw", "location_raw", "cpc_raw"):
        split_extract(sf001, name, folder, 1)
    return folder


def complete(folder: str, sf001: str) -> None:
    for name in ("patent_raw", "inventor_raw", "assignee_raw"):
        split_extract(sf001, name, folder, 3)


def test_clean_patents_stream_restarts(spark, sf001, arriving, tmp_path):
    target = str(tmp_path / "out")
    partial = patents.stream_clean_patents(spark, arriving, target, max_files_per_trigger=1)
    assert same_rows(rows_of(partial), rows_of(PatentData.read(spark, arriving).patents))
    complete(arriving, sf001)
    final = patents.stream_clean_patents(spark, arriving, target, max_files_per_trigger=1)
    expected = PatentData.read(spark, arriving).patents
    assert final.count() == final.select("patent_id").distinct().count()
    assert same_rows(rows_of(final), rows_of(expected))
    assert same_rows(rows_of(expected), rows_of(PatentData.read(spark, sf001).patents))


def test_yearly_counts_stream_restarts(spark, sf001, arriving, tmp_path):
    target = str(tmp_path / "out")
    patents.stream_yearly_counts(spark, arriving, target, max_files_per_trigger=1).collect()
    complete(arriving, sf001)
    got = patents.stream_yearly_counts(spark, arriving, target, max_files_per_trigger=1)
    again = patents.stream_yearly_counts(spark, arriving, target)
    expected = rows_of(trends.yearly_trends(PatentData.read(spark, sf001)))
    assert rows_of(got) == expected
    assert rows_of(again) == expected


def test_inventor_counts_stream(spark, sf001, arriving, tmp_path):
    target = str(tmp_path / "out")
    links.stream_inventor_counts(spark, arriving, target, max_files_per_trigger=1).collect()
    complete(arriving, sf001)
    got = links.stream_inventor_counts(spark, arriving, target, max_files_per_trigger=1)
    expected = PatentData.read(spark, sf001).inventor_counts
    assert same_rows(rows_of(got), rows_of(expected))


def test_relationships_stream(spark, sf001, arriving, tmp_path):
    target = str(tmp_path / "out")
    partial = links.stream_relationships(spark, arriving, target, max_files_per_trigger=1)
    assert same_rows(rows_of(partial), rows_of(PatentData.read(spark, arriving).relationships))
    complete(arriving, sf001)
    got = links.stream_relationships(spark, arriving, target, max_files_per_trigger=1)
    assert same_rows(rows_of(got), rows_of(PatentData.read(spark, sf001).relationships))


def test_weekly_grant_merge_is_resumable(spark, odd, tmp_path):
    target = str(tmp_path / "weekly")
    small = batches.merge_weekly_grants(spark, odd, target, batches_per_commit=700)
    first = rows_of(small)
    again = rows_of(batches.merge_weekly_grants(spark, odd, target, batches_per_commit=700))
    assert same_rows(first, again)
    patents_ = PatentData.read(spark, odd).patents
    # Same ids as a full clean; rows differ only where a later-dated first row
    # lost to an earlier batch.
    assert sorted(r[0] for r in first) == sorted(r.patent_id for r in patents_.select("patent_id").collect())


def test_link_batches_equal_full_rebuild(spark, odd, tmp_path):
    target = str(tmp_path / "links")
    got = batches.merge_link_batches(spark, odd, target, batches=4)
    assert same_rows(rows_of(got), rows_of(PatentData.read(spark, odd).relationships))
    again = batches.merge_link_batches(spark, odd, target, batches=4)
    assert same_rows(rows_of(again), rows_of(got))
    stored = batches.AppendLog(spark, f"{target}/links")
    inventors = stored.read("inventors", "inventor_id string, name string, country string")
    assert same_rows(rows_of(inventors), rows_of(PatentData.read(spark, odd).inventors))


def test_a_link_batch_reads_only_its_own_files(spark):
    rows = batches._stored_batches(spark.range(1000).withColumnRenamed("id", "_ord"), 4)
    own = rows.where("_batch = 1").select("_ord", F.input_file_name().alias("file")).collect()
    assert sorted(r["_ord"] for r in own) == list(range(250, 500))
    assert all("/_batch=1/" in r.file for r in own)
