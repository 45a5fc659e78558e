"""Tab-separated text read in pieces, on small made-up files."""

from __future__ import annotations

import csv

import pytest

from grantlens.sources.raw import read_extract

#: Made-up abstracts: line breaks, tabs, quotes and both at the ends.
TEXTS = ["plain", 'a\nb "c"\n"', "\n\n\n", 'tab\t"\t"\n\td', '"', "", "é\r\nü", "x" * 90 + "\n" + "y\n" * 70, '5" pipe']


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_line_breaks_across_pieces(spark, tmp_path, ending):
    rows = [(str(i), TEXTS[i * i % len(TEXTS)]) for i in range(600)]
    with open(tmp_path / "abstract_raw.tsv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter="\t", lineterminator=ending)
        writer.writerow(("patent_id", "patent_abstract"))
        writer.writerows(rows)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        read = read_extract(spark, str(tmp_path), "abstract_raw")
        assert read.rdd.getNumPartitions() > 20
        found = [(r.patent_id, r.patent_abstract) for r in sorted(read.collect(), key=lambda r: r["_ord"])]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == [(i, text or None) for i, text in rows]
