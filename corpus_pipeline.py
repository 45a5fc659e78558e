"""From raw documents to packed training windows, one stage after the other.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written
as Parquet and read again for the next stage. All but the last return the columns of
``documents``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from grantlens.llm.decontaminate import drop_contaminated
from grantlens.llm.near_duplicates import drop_near_duplicates
from grantlens.llm.packing import pack_documents
from grantlens.llm.quality import drop_rejected
from grantlens.llm.secrets import mask_secrets
from grantlens.llm.tokens import read_tokenizer
from grantlens.sources.fs import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of low quality and toxic ones."""
    return drop_rejected(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clear_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids in windows of equal length."""
    return pack_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_clear_of_benchmarks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; tables between them go to a new
    folder under the shared one."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
