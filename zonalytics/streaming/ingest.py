"""Incremental ingest of landed zone feature files with Structured Streaming.

A file-source stream over the landing folder picks up only files it has not seen
(the checkpoint records them), applies the staged cleaning and appends to the
post-stage Parquet dataset. ``availableNow`` drains what has landed and stops, so the
job can run on a schedule and resume after a stop without repeating or losing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from zonalytics.plans.lake import staged_etl
from zonalytics.schema import FEATURE_CONTRACT_COLUMNS

LANDED_SCHEMA = StructType([StructField(c, StringType()) for c in FEATURE_CONTRACT_COLUMNS])


def landed_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, null_value: str | None = None
) -> DataFrame:
    """Landed pipe-delimited files as a text-only stream with their file name.

    Files may sit in sub-folders named ``file_name=<name>``; the name comes from that
    folder, else from the file itself. ``null_value`` is the files' marker for a missing
    value (by default an empty cell), which keeps empty text apart from missing values.
    """
    reader = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("sep", "|")
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    stream = reader.csv(landing)
    path = F.col("_metadata.file_path")
    from_folder = F.regexp_extract(path, r"file_name=([^/]+)/[^/]+$", 1)
    name = F.when(from_folder != "", F.expr("url_decode(regexp_extract(_metadata.file_path, 'file_name=([^/]+)/[^/]+$', 1))")).otherwise(
        F.regexp_extract(path, r"([^/]+)$", 1)
    )
    return stream.withColumn("file_name", name)


def ingest_on_arrival(
    spark: SparkSession,
    landing: str,
    post_stage: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    null_value: str | None = None,
) -> StreamingQuery:
    """Drains newly landed files into the post-stage dataset and waits until done."""
    staged = staged_etl(landed_stream(spark, landing, max_files_per_trigger, null_value))
    query = (
        staged.writeStream.format("parquet")
        .option("path", post_stage)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
