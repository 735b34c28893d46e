"""Streaming jobs over the given tables: request scoring with capture."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators.ml import linear_prediction
from zonalytics.plans.models import linear_fit, model_rows
from zonalytics.session import fresh_output, is_folder, path_exists
from zonalytics.sources.tables import read_table
from zonalytics.streaming.scoring import FEATURE_COUNT, captured_rows, read_scored, score_and_capture


def table_stream(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int | None = 2**30) -> DataFrame:
    """The Parquet files of table ``name`` under ``root`` read as a file stream.

    The table is one file or a folder of part files. A batch takes files up to
    ``max_bytes_per_trigger``, so that many small ones share the fixed cost of a batch; without
    that limit all new files come in one batch.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_bytes_per_trigger:
        stream = stream.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def can_open(spark: SparkSession, path: str) -> bool:
    """Whether Spark knows the kind of store that ``path`` lies in."""
    try:
        path_exists(spark, path)
    except Py4JJavaError as error:
        if "UnsupportedFileSystemException" not in str(error.java_exception.getClass()):
            raise
        return False
    return True


def served_models(registry: DataFrame, requests: DataFrame) -> dict[int, GBTRegressionModel]:
    """The saved model of each package that served one of ``requests``.

    Left out are packages whose model is not there, or lies in a store that Spark can't open.
    Each kind of store is tried once, since a failed try is slow.
    """
    spark = registry.sparkSession
    kind = F.regexp_extract("model_path", "^([^:/]*):", 1)
    served = registry.join(requests.select("package_id").distinct(), "package_id").select("package_id", "model_path", kind.alias("kind"))
    kinds = [kind for kind, path in served.groupBy("kind").agg(F.min("model_path")).collect() if can_open(spark, path)]
    if not kinds:
        return {}
    reachable = served.where(F.col("kind").isin(kinds)).select("package_id", "model_path").collect()
    return {package: GBTRegressionModel.load(path) for package, path in reachable if path_exists(spark, path)}


def served_prediction(
    models: dict[int, GBTRegressionModel], intercept: float, coefs: list[float]
) -> Callable[[DataFrame], DataFrame]:
    """Adds ``prediction``: the estimate of the row's package, or the linear one without its model."""

    def predict(rows: DataFrame) -> DataFrame:
        nothing = F.array_repeat(F.lit(0.0), FEATURE_COUNT)
        linear = linear_prediction("features", intercept, coefs)
        scored = rows.withColumns({"_vector": array_to_vector(F.coalesce("features", nothing)), "prediction": linear})
        for package, model in models.items():
            # Spark evaluates a model only for the rows whose package asks for it.
            estimates = model.copy().setFeaturesCol("_vector").setPredictionCol("_estimate").transform(scored)
            chosen = F.when(F.col("package_id") == package, F.col("_estimate")).otherwise(F.col("prediction"))
            scored = estimates.withColumn("prediction", chosen).drop("_estimate")
        return scored.drop("_vector")

    return predict


def stream_score_capture(spark: SparkSession, root: str) -> DataFrame:
    """Scores logged requests as they arrive and returns the captured rows.

    Each request is scored with the model of the package that served it, loaded from the
    path in the model registry. Where that path can't be opened from here, a least-squares
    fit on the current model rows stands in. Staging traffic is captured whole and production
    traffic at 80% by a hash of the request id.
    """
    out = fresh_output(spark, "stream_score_capture")
    models = served_models(read_table(spark, root, "model_registry"), read_table(spark, root, "score_requests"))
    predict = served_prediction(models, *linear_fit(model_rows(spark, root)))
    score_and_capture(table_stream(spark, root, "score_requests"), predict, f"{out}/scored", f"{out}/checkpoint")
    return captured_rows(read_scored(spark, f"{out}/scored"))
