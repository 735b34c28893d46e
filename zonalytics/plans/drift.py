"""Drift of scoring requests away from the data that the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators.distributions import distribution_distance
from zonalytics.plans.models import model_rows
from zonalytics.schema import MODEL_FEATURES
from zonalytics.session import materialize
from zonalytics.sources.tables import read_table

# Digits with an optional sign and point; surrounding spaces don't matter.
DECIMAL_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$"


def request_fields(requests: DataFrame) -> DataFrame:
    """Well-formed requests as one row for each feature: endpoint, month, at and value.

    Only comma-separated bodies with a field for each feature count. Repeated log lines count
    once, and a value that is no decimal number is null.
    """
    fields = F.split("body", ",", -1)
    lines = requests.distinct().where((F.col("content_type") == "text/csv") & (F.size(fields) == len(MODEL_FEATURES)))
    cells = lines.select("endpoint", F.trunc("received_at", "month").alias("month"), F.posexplode(fields).alias("at", "field"))
    return cells.select("endpoint", "month", "at", F.when(F.col("field").rlike(DECIMAL_NUMBER), F.trim("field").cast("double")).alias("value"))


def feature_drift(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """How far each endpoint's requests of a month lie from the training rows, by feature.

    ``distance`` is the greatest difference between the shares of values up to any number: 0
    for equal distributions, 1 for ones that don't overlap. Means and distances are null where
    there are no values to compare.
    """
    group = ["endpoint", "month", "at"]
    counts = materialize(request_fields(requests).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n")), "request_values")
    cells = rows.select(F.posexplode("features").alias("at", "value"))
    baseline = materialize(cells.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")), "baseline_values")

    present = F.when(F.col("value").isNotNull(), F.col("n"))
    mean = F.sum(F.col("value") * F.col("n")) / F.sum(present)
    missing = F.sum("n") - F.coalesce(F.sum(present), F.lit(0))
    told = counts.groupBy(*group).agg(F.sum("n").alias("n_requests"), missing.alias("n_missing"), mean.alias("mean_requests"))
    means = baseline.groupBy("at").agg(mean.alias("mean_baseline"))
    distances = distribution_distance(counts.where("value is not null"), baseline, ["endpoint", "month"], "at")
    names = F.array(*map(F.lit, MODEL_FEATURES))
    drift = told.join(means, "at", "left").join(distances, group, "left").withColumn("feature", names[F.col("at")])
    return drift.select("endpoint", "month", "feature", "n_requests", "n_missing", "mean_baseline", "mean_requests", "distance")


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each endpoint's requests a month against the training rows, feature by feature."""
    return feature_drift(read_table(spark, root, "score_requests"), model_rows(spark, root))
