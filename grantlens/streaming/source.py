"""Streaming reader for raw extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.text import null_tokens_to_null
from grantlens.schemas import RAW_COLUMNS
from grantlens.sources.fs import _jvm_path


def stream_extract(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of one raw extract as they appear.

    ``<source_dir>/<name>.parquet`` may be a folder of part files (each new
    file is new input) or a single file. Rows carry ``_file`` and ``_row``
    (path and position in the file); files are ordered by path within a
    micro-batch and by arrival across micro-batches.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    static = spark.read.parquet(path)
    columns = RAW_COLUMNS[name]
    schema = static.select(*columns).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return stream.select(
        *[null_tokens_to_null(c).alias(c) for c in columns],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
