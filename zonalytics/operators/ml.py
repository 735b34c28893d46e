"""Modelling building blocks: exact seeded splits, least squares, metrics, forests, boosting.

Splits rank rows by a seeded hash of their content. Identical rows are interchangeable,
so they are first collapsed into (row, copies) with partial aggregation; cumulative
offsets come from per-bucket totals (a table of at most 4,096 rows), and copies are
expanded back at the end. No window ever holds a whole group of copies or the whole
table, and the cut sizes are exact on any partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

BUCKET_CHARS = 3  # hash prefix length: 16^3 = 4,096 buckets


def content_hash(*cols: str | Column) -> Column:
    """Stable text id of a row's content (identical rows share it)."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def seeded_split(rows: DataFrame, seed: int, cuts: list[Column], names: list[str], id_col: str = "row_hash") -> DataFrame:
    """Assigns every row to a part after a seeded shuffle, with exact part sizes.

    ``cuts`` are column expressions of ``n`` (the row count), ascending; part k holds the
    rows ranked in [cut_{k-1}, cut_k). ``names`` has one more entry than ``cuts``.
    Output: the input columns plus ``split`` and ``copy`` (1-based index among identical
    rows, which makes ``id_col`` + ``copy`` unique).
    """
    payload = [c for c in rows.columns if c != id_col]
    keyed = rows.withColumn("_order", F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col)), 256))
    groups = keyed.groupBy(id_col, "_order").agg(
        F.count(F.lit(1)).alias("_m"), *[F.first(c).alias(c) for c in payload]
    ).withColumn("_bucket", F.substring("_order", 1, BUCKET_CHARS))
    totals = groups.groupBy("_bucket").agg(F.sum("_m").alias("_bucket_n"))
    offsets = totals.select(
        "_bucket",
        (F.sum("_bucket_n").over(Window.orderBy("_bucket")) - F.col("_bucket_n")).alias("_bucket_off"),
        F.sum("_bucket_n").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    within = Window.partitionBy("_bucket").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = groups.join(F.broadcast(offsets), "_bucket").withColumn(
        "_start", F.col("_bucket_off") + F.sum("_m").over(within) - F.col("_m")
    )
    n = F.col("_n")
    bounds = [F.lit(0)] + [c(n) if callable(c) else c for c in cuts] + [n]
    parts = []
    for k, name in enumerate(names):
        lo = F.greatest(bounds[k], F.col("_start"))
        hi = F.least(bounds[k + 1], F.col("_start") + F.col("_m"))
        parts.append(
            F.struct(F.lit(name).alias("split"), (lo - F.col("_start") + 1).alias("first"), (hi - lo).alias("count"))
        )
    exploded = ranked.select(id_col, *payload, F.explode(F.array(*parts)).alias("_p")).where(F.col("_p.count") > 0)
    copies = exploded.select(
        id_col,
        *payload,
        F.col("_p.split").alias("split"),
        F.explode(F.sequence(F.col("_p.first"), F.col("_p.first") + F.col("_p.count") - 1)).alias("copy"),
    )
    return copies.withColumn("copy", F.col("copy").cast("long"))


# ----------------------------------------------------------------------------- least squares


def least_squares(rows: DataFrame, width: int, features: str = "features", label: str = "label") -> tuple[float, np.ndarray]:
    """Least squares with intercept; the minimum-norm solution when features are collinear.

    Each partition adds its rows' cross products [1, x, y]^T [1, x, y] with NumPy; Spark
    sums the (width + 2)^2 entries, and only that small matrix reaches the driver, where
    the centred normal equations are solved with a pseudo-inverse.
    """
    size = width + 2
    schema = StructType([StructField("k", LongType()), StructField("v", DoubleType())])
    partial = rows.select(F.col(features).alias("features"), F.col(label).cast("double").alias("label")).mapInPandas(
        _partial_gram(width), schema
    )
    sums = partial.groupBy("k").agg(F.sum("v").alias("v")).collect()
    m = np.zeros(size * size)
    for r in sums:
        m[r["k"]] = r["v"]
    m = m.reshape(size, size)
    n = m[0, 0]
    if n == 0:
        raise ValueError("no rows to fit")
    sx = m[0, 1 : width + 1]
    sy = m[0, width + 1]
    sxx = m[1 : width + 1, 1 : width + 1]
    sxy = m[1 : width + 1, width + 1]
    mx = sx / n
    my = sy / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    beta = np.linalg.pinv(cxx, rcond=1e-12, hermitian=True) @ cxy
    intercept = my - mx @ beta
    return float(intercept), beta


def _partial_gram(width: int):
    size = width + 2

    def fn(batches):
        g = np.zeros((size, size))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["features"].to_numpy()).astype(float).reshape(len(pdf), width)
            y = pdf["label"].to_numpy(dtype=float)
            z = np.hstack([np.ones((len(y), 1)), x, y[:, None]])
            g += z.T @ z
        yield pd.DataFrame({"k": np.arange(size * size, dtype=np.int64), "v": g.ravel()})

    return fn


def linear_prediction(features: str, intercept: float, coefs: np.ndarray) -> Column:
    """``intercept + features . coefs`` as a Spark expression (no Python per row)."""
    coef_array = F.array(*[F.lit(float(c)) for c in coefs])
    return F.lit(float(intercept)) + F.aggregate(
        F.zip_with(F.col(features), coef_array, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
    )


# ----------------------------------------------------------------------------- metrics


def regression_metrics_of(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, MAE, MSE, R-squared (null for a constant label) and population deviation of residuals."""
    e = F.col(prediction) - F.col(label)
    stats = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
        F.stddev_pop(e).alias("sd_residual"),
    )
    return stats.select(
        "n",
        "mae",
        "mse",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        "sd_residual",
    )


# ----------------------------------------------------------------------------- MLlib helpers


def with_vector(df: DataFrame, features: str = "features", out: str = "fv") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def assembler(cols: list[str], out: str = "fv") -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep")


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The boosted model after its first ``rounds`` trees, without another fit."""
    sc = SparkSession.getActiveSession().sparkContext
    regression = sc._jvm.org.apache.spark.ml.regression
    trees = sc._gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    weights = sc._gateway.new_array(sc._jvm.double, rounds)
    grown, given = model._java_obj.trees(), model.treeWeights
    for i in range(rounds):
        trees[i], weights[i] = grown[i], float(given[i])
    cut = GBTRegressionModel(regression.GBTRegressionModel(model.uid, trees, weights))
    return cut.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())
