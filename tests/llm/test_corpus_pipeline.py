"""The whole pipeline over a small corpus: every token of what is kept is packed."""

from __future__ import annotations

import corpus_pipeline


def test_packs_what_the_stages_keep(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, counts = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == documents.columns
        counts.append(docs.count())
    assert documents.count() > counts[0] > counts[1] >= counts[2] == counts[3] > 0
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == counts[3]
    whole = packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).toDF("doc_id", "a", "b")
    assert whole.where("a <> b").count() == 0
