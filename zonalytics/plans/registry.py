"""Model lifecycle jobs: training sets, gate, registration, deployment choice and scoring.

The registry is a table of model packages; jobs read it as a DataFrame and append new
packages to a registry dataset of their own, never rewriting the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.operators.ml import regression_metrics_of, with_vector
from zonalytics.plans.models import (
    DEFAULT_GROUP,
    GATE_THRESHOLD,
    early_stopping_fit,
    metrics_report_of,
    model_rows,
    three_way_rows,
)
from zonalytics.schema import MODEL_FEATURES
from zonalytics.session import fresh_output, materialize, output_root, path_exists
from zonalytics.sources.tables import read_delimited, read_table, write_delimited, write_json, write_parquet

PENDING = "PendingManualApproval"
APPROVED = "Approved"


class GateFailedError(RuntimeError):
    """Raised when a trained model does not pass the quality gate."""


def reported_r2(report: str = "report"):
    """R-squared read from a JSON evaluation report; null unless a finite number."""
    parsed = F.from_json(
        F.col(report), "regression_metrics struct<r2_score struct<value double>>", {"allowNonNumericNumbers": "true"}
    )
    value = parsed["regression_metrics"]["r2_score"]["value"]
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def quality_gate_of(registry: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Per package: reported R-squared and whether it is strictly above ``threshold``."""
    scored = registry.select("package_id", reported_r2().alias("r2"))
    return scored.select("package_id", "r2", F.coalesce(F.col("r2") > F.lit(threshold), F.lit(False)).alias("passed"))


def quality_gate(spark: SparkSession, root: str, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Passes a registered run only when its reported R-squared is strictly above 0.25."""
    return quality_gate_of(read_table(spark, root, "model_registry"), threshold)


QUALITY_GATE_SQL = """
WITH v AS (
  SELECT package_id,
    CASE WHEN report IS NOT NULL AND json_valid(report)
              AND json_type(report, '$.regression_metrics.r2_score.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(report, '$.regression_metrics.r2_score.value') AS DOUBLE) END AS r2
  FROM model_registry
)
SELECT package_id, CASE WHEN isfinite(r2) THEN r2 END AS r2, coalesce(isfinite(r2) AND r2 > 0.25, false) AS passed FROM v
"""


def latest_approved_of(registry: DataFrame) -> DataFrame:
    """Newest approved package per group: latest created_at, then version, then package_id."""
    approved = registry.where(F.col("status") == APPROVED)
    best = approved.groupBy("group_name").agg(
        F.max(F.struct("created_at", "version", "package_id", "model_path")).alias("b")
    )
    return best.select("group_name", "b.package_id", "b.version", "b.created_at", "b.model_path")


def groups_without_approval(registry: DataFrame) -> DataFrame:
    return registry.groupBy("group_name").agg(F.count_if(F.col("status") == APPROVED).alias("n_approved")).where(
        F.col("n_approved") == 0
    ).select("group_name", F.lit("no approved model package").alias("error"))


def latest_approved(spark: SparkSession, root: str) -> DataFrame:
    """The package each deployment serves; groups with none are written out as errors."""
    registry = read_table(spark, root, "model_registry")
    out = fresh_output(spark, "latest_approved")
    write_parquet(groups_without_approval(registry), f"{out}/errors")
    return latest_approved_of(registry)


LATEST_APPROVED_SQL = """
SELECT group_name, package_id, version, created_at, model_path FROM (
  SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY created_at DESC, version DESC, package_id DESC) AS rn
  FROM model_registry WHERE status = 'Approved'
) WHERE rn = 1
"""


def _feature_columns(df: DataFrame) -> list:
    return [F.col("features")[i].alias(c) for i, c in enumerate(MODEL_FEATURES)]


def write_training_sets(parts: DataFrame, out: str) -> dict[str, str]:
    """Writes train, validation, test_x, test_y (with a row id) and the unlabelled baseline."""
    rows = parts.withColumn("row_id", F.concat_ws("-", "row_hash", F.col("copy").cast("string")))
    paths = {name: f"{out}/{name}" for name in ["train", "validation", "test_x", "test_y", "baseline"]}
    for name in ["train", "validation"]:
        write_delimited(rows.where(F.col("split") == name).select("label", *_feature_columns(rows)), paths[name], sep=",")
    test = rows.where(F.col("split") == "test")
    write_delimited(test.select("row_id", *_feature_columns(rows)), paths["test_x"], sep=",")
    write_delimited(test.select("row_id", "label"), paths["test_y"], sep=",")
    write_delimited(rows.select(*_feature_columns(rows)), paths["baseline"], sep=",", header=False)
    return paths


def export_training_sets(spark: SparkSession, root: str) -> DataFrame:
    """Writes the three-way split as five comma-delimited datasets and describes them.

    Each description is measured by reading the written files back.
    """
    parts = three_way_rows(model_rows(spark, root))
    paths = write_training_sets(parts, fresh_output(spark, "export_training_sets"))
    described = []
    for name, path in paths.items():
        header = name != "baseline"
        back = read_delimited(spark, path, sep=",", header=header)
        described.append(
            back.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("file"), "n_rows", F.lit(len(back.columns)).alias("n_columns"), F.lit(header).alias("has_header")
            )
        )
    out = described[0]
    for d in described[1:]:
        out = out.unionByName(d)
    return out


def own_registry(spark: SparkSession) -> str:
    """The dataset to which model builds append their packages."""
    return f"{output_root(spark)}/model_registry"


def build_model(
    spark: SparkSession,
    root: str,
    group: str = DEFAULT_GROUP,
    threshold: float = GATE_THRESHOLD,
    registry_path: str | None = None,
    register: bool = True,
) -> tuple[DataFrame, str]:
    """Runs the model build and returns (run row, saved model path); see train_and_register."""
    registry_path = registry_path or own_registry(spark)
    out = fresh_output(spark, "train_and_register")
    parts = materialize(three_way_rows(model_rows(spark, root)))
    write_training_sets(parts, f"{out}/splits")
    vec = with_vector(parts)
    model, rounds = early_stopping_fit(vec.where(F.col("split") == "train"), vec.where(F.col("split") == "validation"))
    model_path = f"{out}/model"
    model.write().save(model_path)
    scored = model.transform(vec.where(F.col("split") == "test")).select("label", "prediction")
    metrics = regression_metrics_of(scored).first()
    report = metrics_report_of(spark.createDataFrame([metrics.asDict()], "n long, mae double, mse double, r2 double, sd_residual double"))
    write_json(report, f"{out}/evaluation")
    r2 = metrics["r2"]
    passed = r2 is not None and r2 == r2 and r2 > threshold
    registry = read_table(spark, root, "model_registry").select("group_name", "version", "package_id")
    if path_exists(spark, registry_path):
        registry = registry.unionByName(spark.read.parquet(registry_path).select("group_name", "version", "package_id"))
    latest = registry.agg(F.max(F.when(F.col("group_name") == group, F.col("version"))).alias("v"), F.max("package_id").alias("p")).first()
    version = (latest["v"] or 0) + 1
    status = PENDING if passed else None
    if passed and register:
        row = spark.createDataFrame(
            [
                (
                    (latest["p"] or 0) + 1,
                    group,
                    version,
                    PENDING,
                    dt.datetime.now().replace(microsecond=0),
                    model_path,
                    report.select(F.to_json("regression_metrics").alias("r")).first()["r"],
                )
            ],
            "package_id long, group_name string, version int, status string, created_at timestamp_ntz, model_path string, report string",
        )
        write_parquet(row, registry_path, mode="append")
    run = spark.createDataFrame(
        [(group, version, r2, metrics["mse"], passed, status, rounds, model_path)],
        "group_name string, version int, r2 double, mse double, passed boolean, status string, n_rounds int, model_path string",
    )
    return run, model_path


def train_and_register(
    spark: SparkSession,
    root: str,
    group: str = DEFAULT_GROUP,
    threshold: float = GATE_THRESHOLD,
    registry_path: str | None = None,
    fail_on_gate: bool = True,
) -> DataFrame:
    """The model build: split, train with early stopping, evaluate, gate and register.

    Writes the split files, the saved model and the evaluation report. A passing model
    is appended to the registry dataset as awaiting manual approval, with version one
    above the group's latest; a failing one is not registered and the run fails
    (``GateFailedError``) unless ``fail_on_gate`` is false.
    """
    run, _ = build_model(spark, root, group, threshold, registry_path)
    first = run.first()
    if not first["passed"] and fail_on_gate:
        raise GateFailedError(f"model of group {group} failed the gate: r2={first['r2']} is not above {threshold}")
    return run.select("group_name", "version", "r2", "mse", "passed", "status")


def model_build_report(spark: SparkSession, root: str) -> DataFrame:
    """The model build's row, also when its model fails the gate and is not registered."""
    return train_and_register(spark, root, fail_on_gate=False)


def batch_score(spark: SparkSession, root: str, model_path: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Loads the saved model and predicts every model row.

    Without ``model_path`` it is the newest model that the build registered. If there is none
    yet, a model is built and saved, but not registered.
    """
    registry_path = registry_path or own_registry(spark)
    if model_path is None and path_exists(spark, registry_path):
        newest = spark.read.parquet(registry_path).agg(F.max(F.struct("created_at", "package_id", "model_path")).alias("b"))
        model_path = newest.select("b.model_path").first()[0]
    if model_path is None:
        _, model_path = build_model(spark, root, register=False)
    model = GBTRegressionModel.load(model_path)
    rows = with_vector(model_rows(spark, root))
    return model.transform(rows).select("row_hash", "label", "prediction")
