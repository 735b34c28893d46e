"""Scoring of logged requests as a stream, with data capture.

The stream parses request bodies, scores them with the served models and appends what is
kept to one Parquet sink: the captured share (all staging traffic, a fixed hash-selected
share of production) and, in a quarantine folder of their own, all bodies that do not parse.

Log lines already seen are known from the stream's state, so the sink is never read back.
Lines may come late by any time, so the state keeps 32 bytes for each line; RocksDB holds
them on the executors' disks, and each micro-batch adds only its changes to the checkpoint.
The file sink commits each micro-batch once, so a restart neither repeats nor loses rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FEATURE_COUNT = 53
PROD_CAPTURE_PERCENT = 80
SCORED_SCHEMA = (
    "request_id long, endpoint string, package_id long, received_at timestamp_ntz, content_type string, body string, "
    "prediction double, captured boolean, parse_ok boolean"
)
_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def line_key() -> Column:
    """Identity of one log line: a hash of every logged field."""
    line = F.to_json(F.struct("request_id", "endpoint", "package_id", "received_at", "content_type", "body"))
    return F.unhex(F.sha2(line, 256))


def parse_body() -> tuple[Column, Column]:
    """(parse_ok, features): a text/csv body of exactly 53 decimal numbers."""
    parts = F.split(F.col("body"), ",", -1)
    ok = (
        (F.col("content_type") == "text/csv")
        & F.col("body").isNotNull()
        & (F.size(parts) == FEATURE_COUNT)
        & F.forall(parts, lambda p: p.rlike(_NUMBER))
    )
    ok = F.coalesce(ok, F.lit(False))
    features = F.when(ok, F.transform(parts, lambda p: p.cast("double")))
    return ok, features


def captured(endpoint: Column, request_id: Column, prod_percent: int = PROD_CAPTURE_PERCENT) -> Column:
    """Capture rule: every staging row; a prod row when a hash of its id falls in the share."""
    bucket = F.pmod(F.xxhash64(request_id), F.lit(100))
    return F.when(endpoint == "prod", bucket < prod_percent).otherwise(F.lit(True))


def scored_lines(requests: DataFrame, predict: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each log line once, with ``parse_ok``, ``prediction`` and ``captured``.

    ``predict`` adds ``prediction`` to rows with ``package_id`` and ``features``, which is null
    where the body does not parse; there the prediction is null too.
    """
    ok, features = parse_body()
    lines = requests.withColumn("line_key", line_key()).dropDuplicates(["line_key"])
    scored = predict(lines.withColumns({"parse_ok": ok, "features": features}))
    return scored.select(
        "request_id",
        "endpoint",
        "package_id",
        "received_at",
        "content_type",
        "body",
        F.when(F.col("parse_ok"), F.col("prediction")).alias("prediction"),
        captured(F.col("endpoint"), F.col("request_id")).alias("captured"),
        "parse_ok",
    )


def score_and_capture(
    requests: DataFrame, predict: Callable[[DataFrame], DataFrame], path: str, checkpoint: str
) -> StreamingQuery:
    """Runs the capture stream into ``path`` until the available input is drained.

    ``read_scored`` reads the rows back.
    """
    spark = requests.sparkSession
    kept = scored_lines(requests, predict).where(F.col("captured") | ~F.col("parse_ok"))
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            kept.writeStream.partitionBy("captured", "parse_ok")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(path)
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return query


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``score_and_capture`` has written into ``path``."""
    return spark.read.schema(SCORED_SCHEMA).parquet(path)


def captured_rows(scored: DataFrame) -> DataFrame:
    """The captured requests with their predictions."""
    return scored.where("captured").select("request_id", "endpoint", "received_at", "parse_ok", "prediction")


def quarantined_rows(scored: DataFrame) -> DataFrame:
    """The requests whose bodies do not parse, captured or not."""
    return scored.where("not parse_ok").select("request_id", "endpoint", "package_id", "received_at", "content_type", "body")
