"""Raw extract reader: named text columns, null tokens mapped, file order kept.

Extracts are Parquet files or folders (``<name>.parquet``) or headered
tab-separated text (``<name>.tsv``). Columns are chosen by name; extra or
reordered columns are ignored. Every kept row carries ``_ord``, a long that
orders rows as they appear in the extract: the rank of the row's file among the
extract's files in path order (upper bits) and the row's position in that file
(lower 40 bits). It is attached at the scan, before any shuffle, so later
"first row per key" steps are deterministic on any number of executors.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.text import null_tokens_to_null
from grantlens.schemas import OPTIONAL_EXTRACTS, ORDER_COL, RAW_COLUMNS, RAW_EXTRA_COLUMNS
from grantlens.sources.fs import path_exists
from grantlens.sources.records import FILE_BITS, join_lines


# Scheme and authority of a file URI ("file:", "file://", "hdfs://host:port").
# The planner lists files as "file:///a" while scans report "file:/a", so both
# sides are compared without them.
_URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _plain_path(path: str) -> str:
    return re.sub(_URI_PREFIX, "", path)


def _file_rank(df: DataFrame, path_col: Column) -> tuple[DataFrame, Column]:
    files = sorted(_plain_path(f) for f in df.inputFiles())
    if len(files) <= 1:
        return df, F.lit(0).cast("long")
    # The file list is planning metadata the driver already holds; its size is
    # the file count, not the data size.
    lookup = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(files)], "_plain string, _file_rank long")
    plain = F.regexp_replace(path_col, _URI_PREFIX, "")
    df = df.withColumn("_plain", plain).join(F.broadcast(lookup), "_plain", "left").drop("_plain")
    rank = F.col("_file_rank")
    return df, F.when(rank.isNull(), F.raise_error(F.lit("input file missing from the file listing"))).otherwise(
        rank
    )


def locate_extract(
    spark: SparkSession, source_dir: str, name: str, files: dict[str, str] | None = None
) -> tuple[str, str] | None:
    """Path and format of an extract, or ``None``. A path given in ``files`` must exist,
    except that of an optional extract. Relative ones are under ``source_dir``; without
    it only the extracts in ``files`` exist."""
    if files and name in files:
        given = files[name]
        path = given if re.match(_URI_PREFIX, given) else posixpath.join(source_dir, given)
        if not path_exists(spark, path):
            if name in OPTIONAL_EXTRACTS:
                return None
            raise FileNotFoundError(path)
        return path, "tsv" if re.search(r"\.(tsv|txt)(\.\w+)?$", path) else "parquet"
    if not source_dir:
        return None
    base = source_dir.rstrip("/")
    for suffix, fmt in ((".parquet", "parquet"), (".tsv", "tsv"), ("", "parquet")):
        path = f"{base}/{name}{suffix}"
        if path_exists(spark, path):
            return path, fmt
    return None


def _read_records(spark: SparkSession, path: str, header: DataFrame, options: dict[str, str]) -> DataFrame | None:
    """The rows of tab-separated files with their position as ``_ord``, read in parallel.
    ``None`` if lines end in carriage returns alone."""
    text = spark.read.option("lineSep", "\n").text(path)
    first = text.select(F.instr("value", "\r").alias("at"), F.length("value").alias("size")).first()
    if first is not None and 0 < first["at"] < first["size"]:
        return None
    lines = text.select(
        F.col("value").cast("binary").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
    )
    lines, rank = _file_rank(lines, F.col("_file"))
    records = join_lines(lines.select((F.shiftleft(rank, FILE_BITS) + F.col("_start")).alias("piece"), "line"))
    record = F.col("record").cast("string")
    if first is not None and first["at"]:
        record = F.regexp_replace(record, "\r$", "")
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in header.columns)
    parsed = F.from_csv(record, schema, options | {"lineSep": "\n", "multiLine": "true"})
    return records.select(F.col("position").alias(ORDER_COL), F.inline(F.array(parsed)))


def read_extract(
    spark: SparkSession,
    source_dir: str,
    name: str,
    columns: tuple[str, ...] | None = None,
    optional: bool | None = None,
    multiline: bool = True,
    keep_extra: bool = False,
    keep_all: bool = False,
    files: dict[str, str] | None = None,
) -> DataFrame | None:
    """Read one raw extract as text with null tokens mapped to null and ``_ord``.

    A missing required extract raises ``FileNotFoundError``; a missing optional
    one (``cpc_raw`` by default) returns ``None``. ``keep_extra`` adds the
    further documented columns the extract has, ``keep_all`` all others too. ``files`` maps extract names to
    paths where they differ from ``<name>.parquet`` and ``<name>.tsv``.
    """
    columns = tuple(columns or RAW_COLUMNS[name])
    optional = name in OPTIONAL_EXTRACTS if optional is None else optional
    found = locate_extract(spark, source_dir, name, files)
    if found is None:
        if optional:
            return None
        raise FileNotFoundError(f"raw extract {name!r} not found under {source_dir}")
    path, fmt = found
    if fmt == "parquet":
        df = spark.read.parquet(path)
        row = F.col("_metadata.row_index")
    else:
        # Quoted fields may hold tabs and line breaks; doubled quotes escape a
        # quote. Malformed rows are kept (short rows are padded with nulls).
        options = {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
        df = spark.read.options(header=True, multiLine=multiline, encoding="UTF-8", **options).csv(path)
        records = _read_records(spark, path, df, options) if multiline else None
        df = df if records is None else records
        # The id's low bits are the position in the task. A file read in several
        # splits adds where the split starts: a row takes a byte or more, so rows
        # of a later split always get larger numbers.
        row = F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    if keep_extra:
        present = set(df.columns)
        columns += tuple(c for c in RAW_EXTRA_COLUMNS.get(name, ()) if c in present and c not in columns)
    if keep_all:
        columns += tuple(c for c in df.columns if c not in columns and c != ORDER_COL)
    if ORDER_COL in df.columns:  # joined records have their order; a landed copy keeps that of its source
        return df.select(*[null_tokens_to_null(F.col(f"`{c}`").cast("string")).alias(c) for c in columns], ORDER_COL)
    df = df.select(
        *[F.col(f"`{c}`").cast("string").alias(c) for c in columns],
        F.col("_metadata.file_path").alias("_file"),
        row.alias("_row"),
    )
    df, rank = _file_rank(df, F.col("_file"))
    return df.select(
        *[null_tokens_to_null(c).alias(c) for c in columns],
        (F.shiftleft(rank, FILE_BITS) + F.col("_row")).alias(ORDER_COL),
    )


def read_extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame | None]:
    """All six raw extracts of a folder; ``cpc_raw`` maps to ``None`` when absent."""
    return {name: read_extract(spark, source_dir, name) for name in RAW_COLUMNS}
