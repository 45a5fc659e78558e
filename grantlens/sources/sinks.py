"""Result writers: headered CSV exchange files and indented JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of every file the library writes: comma separated, a field quoted
# only when it holds a comma, quote or line break, quotes doubled, null as an
# empty field, surrounding spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def plain_number_text(c: Column) -> Column:
    """A double as plain decimal text without exponent: 14556800.0, 66.67."""
    text = F.regexp_replace(c.cast("decimal(38,10)").cast("string"), r"0+$", "")
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)
    )


def _plain_doubles(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            plain_number_text(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_result_csv(df: DataFrame, path: str, sort: list[Column] | None = None) -> None:
    """Write a bounded result (a top-k or a per-year series) as one headered
    CSV part file under ``path``; counts stay integers and doubles are written
    without exponent notation."""
    out = _plain_doubles(df).coalesce(1)
    if sort:
        out = out.sortWithinPartitions(*sort)
    out.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a clean table as headered CSV exchange files (one per task)."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_table_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exchange CSV files back as text, selecting columns by name; an
    empty field is null."""
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row frame as one indented JSON document (nulls written,
    non-ASCII kept)."""
    text = F.to_json(
        F.struct(*[F.col(c) for c in doc.columns]), {"pretty": "true", "ignoreNullFields": "false"}
    )
    doc.select(text.alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def read_clean_csv_tables(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Read exchange CSV files ``<folder>/<table>.csv`` back as typed tables:
    text by column name, numbers and dates parsed leniently (null when they do
    not parse). A missing file gives an empty table of the same schema."""
    from grantlens.sources.fs import path_exists

    tables = {}
    for name, schema in schemas.items():
        path = f"{folder.rstrip('/')}/{name}.csv"
        if not path_exists(spark, path):
            tables[name] = spark.createDataFrame([], schema)
            continue
        text = read_table_csv(spark, path, [f.name for f in schema.fields])
        tables[name] = text.select(
            *[
                (
                    F.col(f.name).try_cast("double").try_cast(f.dataType)
                    if isinstance(f.dataType, (T.IntegerType, T.LongType))
                    else F.try_to_date(F.col(f.name), "yyyy-MM-dd")
                    if isinstance(f.dataType, T.DateType)
                    else F.col(f.name)
                ).alias(f.name)
                for f in schema.fields
            ]
        )
    return tables
