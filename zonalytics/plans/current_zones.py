"""One current row per zone, kept up to date as feature files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import strip_ws
from zonalytics.plans.lake import LAKE_OBSERVABILITY_SQL, type_to_contract
from zonalytics.plans.streams import table_stream
from zonalytics.schema import FEATURE_CONTRACT_COLUMNS
from zonalytics.session import fresh_output, materialize
from zonalytics.sources.datasets import current_version, read_dataset, replace_dataset

ZONE = ["comuna", "barrio"]
VALUES = [c for c in FEATURE_CONTRACT_COLUMNS if c not in (*ZONE, "ingest_time")]


def newest(rows: DataFrame) -> DataFrame:
    """Per zone, the greatest of each column.

    Each value carries the date, arrival and name of its file in front, so the greatest is the
    newest. Hence the order of merging doesn't matter, nor does merging a file twice.
    """
    return rows.groupBy(*ZONE).agg(*[F.max(c).alias(c) for c in ["as_of", *VALUES]])


def newest_of_files(landed: DataFrame) -> DataFrame:
    """The newest values of each zone in whole landed files, with the files they come from.

    A file is as new as its greatest ``ingest_time``; one without any is older than all others.
    Cells that are null, blank or no valid value of their type never count, and rows without a
    zone only tell their file's date.
    """
    rows = materialize(type_to_contract(landed, ["file_name", "landed_at"]), "landed_files")
    dates = rows.groupBy("file_name").agg(F.max("ingest_time").alias("as_of"))
    rows = rows.dropna(subset=ZONE).join(dates, "file_name")
    rows = rows.withColumn("geometry", F.when(strip_ws(F.col("geometry")) != "", F.col("geometry")))
    stamped = [F.when(F.col(c).isNotNull(), F.struct("as_of", "landed_at", "file_name", F.col(c).alias("value"))).alias(c) for c in VALUES]
    return newest(rows.select(*ZONE, "as_of", *stamped))


def merge_files(landed: DataFrame, dataset: str) -> None:
    """Merges whole landed files into the stored zones at ``dataset``, reading no earlier file."""
    zones, spark = newest_of_files(landed), landed.sparkSession
    if current_version(spark, dataset):
        zones = newest(read_dataset(spark, dataset).unionByName(zones))
    replace_dataset(zones, dataset)


def current_values(zones: DataFrame) -> DataFrame:
    """The stored zones without the files that their values come from."""
    return zones.select(*ZONE, *[F.col(c)["value"].alias(c) for c in VALUES], "as_of")


def current_zone_features(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each zone's newest valid value of every feature, over all landed files.

    ``folder`` keeps the stored zones and the stream's progress: a later run with the same
    folder reads only what has landed since. By default each run starts from nothing. A run that
    is repeated after a stop merges its files again, which changes nothing.
    """
    folder = folder or fresh_output(spark, "current_zone_features")
    # All that has landed comes in one batch, so that no file is split.
    landed = table_stream(spark, root, "zone_stats_raw", max_bytes_per_trigger=None)
    merge = landed.writeStream.foreachBatch(lambda batch, _: merge_files(batch, f"{folder}/zones"))
    merge.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return current_values(read_dataset(spark, f"{folder}/zones"))


CURRENT_ZONE_FEATURES_SQL = (
    "WITH typed AS ("
    + LAKE_OBSERVABILITY_SQL.replace("SELECT ", "SELECT file_name, landed_at, ", 1)
    + """),
dated AS (SELECT *, max(ingest_time) OVER (PARTITION BY file_name) AS file_date FROM typed),
stamped AS (SELECT *, {'d': coalesce(file_date, DATE '0001-01-01'), 'l': landed_at, 'f': file_name} AS s FROM dated)
SELECT comuna, barrio, """
    + ", ".join(
        f"max({{'s': s, 'v': {c}}}) FILTER ({c} IS NOT NULL" + (r" AND regexp_matches(geometry, '\S')" if c == "geometry" else "") + f").v AS {c}"
        for c in VALUES
    )
    + ", max(file_date) AS as_of FROM stamped WHERE comuna IS NOT NULL AND barrio IS NOT NULL GROUP BY comuna, barrio"
)
