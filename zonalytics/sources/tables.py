"""Scans and sinks.

Every reader takes its folder as an argument and returns a lazy DataFrame, so filters
and projections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from zonalytics.schema import THEFT_SCHEMA


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_thefts(spark: SparkSession, root: str, table: str = "thefts") -> DataFrame:
    """The incident extract with its explicit 36-column schema; codes stay text."""
    return read_table(spark, root, table, THEFT_SCHEMA)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Delimited text (comma, semicolon or pipe), with or without header.

    Without a schema every column is read as text: codes keep their leading zeros.
    Quoted values may span lines.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
    )
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_landed_zone_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed pipe-delimited zone feature files as text, with the source file name."""
    return read_delimited(spark, path, sep="|", header=True).withColumn(
        "file_name", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = True) -> str:
    """Write delimited text into a new folder (one file per partition).

    Array, map and struct columns, which text files cannot hold, are written as JSON text.
    """
    complex_types = (ArrayType, MapType, StructType)
    df = df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, complex_types) else F.col(f.name) for f in df.schema.fields]
    )
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", header)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write a Parquet dataset, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines into a new folder."""
    df.write.mode("errorifexists").json(path)
    return path
