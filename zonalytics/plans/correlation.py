"""Correlation jobs on the typed zone feature table.

Pearson r for every pair of columns over the rows where both are present. Each
partition adds masked moment matrices with NumPy (counts, sums, squares and cross
products for all pairs at once); Spark sums the partials and only the small matrices
reach the driver, where r is formed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from zonalytics.plans.lake import lake_typed
from zonalytics.schema import COUNT_FEATURES, LABEL

CORRELATION_COLUMNS = [LABEL] + COUNT_FEATURES
PRUNE_THRESHOLD = 0.9


def _moments(width: int, centre: np.ndarray):
    """Sums of centred values by pair, and each column's least and greatest value by pair."""

    def fn(batches):
        acc = np.zeros((4, width, width))
        ends = np.full((2, width, width), np.inf)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf.to_numpy(dtype=float) - centre
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(float)
            acc[0] += mf.T @ mf
            acc[1] += x0.T @ mf
            acc[2] += (x0 * x0).T @ mf
            acc[3] += x0.T @ x0
            for j in range(width):
                rows = np.where(m & m[:, j : j + 1], x, np.inf)
                ends[0, :, j] = np.minimum(ends[0, :, j], rows.min(axis=0))
                ends[1, :, j] = np.minimum(ends[1, :, j], np.where(np.isinf(rows), np.inf, -rows).min(axis=0))
        values = np.concatenate([acc.ravel(), ends.ravel()])
        yield pd.DataFrame({"k": np.arange(values.size, dtype=np.int64), "v": values})

    return fn


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, diagonal included; null without variance."""
    width = len(cols)
    schema = StructType([StructField("k", LongType()), StructField("v", DoubleType())])
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = values.agg(*[F.avg(F.nanvl(c, F.lit(None))).alias(c) for c in cols]).first()
    centre = np.array([m or 0.0 for m in means])
    total = F.when(F.col("k") < 4 * width * width, F.sum("v")).otherwise(F.min("v"))
    sums = values.mapInPandas(_moments(width, centre), schema).groupBy("k").agg(total.alias("v")).collect()
    acc = np.zeros(6 * width * width)
    for row in sums:
        acc[row["k"]] = row["v"]
    n, sx, sxx, sxy, low, minus_high = acc.reshape(6, width, width)
    # Rounding leaves a constant column a tiny variance, so its range decides.
    varies = -minus_high > low
    # For pair (a, b): sx[a, b] sums a where b is present; sx[b, a] sums b where a is present.
    sy, syy = sx.T, sxx.T
    cov = n * sxy - sx * sy
    var_a = n * sxx - sx * sx
    var_b = n * syy - sy * sy
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = None
            if n[i, j] >= 2 and varies[i, j] and varies[j, i] and var_a[i, j] > 0 and var_b[i, j] > 0:
                r = float(max(-1.0, min(1.0, cov[i, j] / np.sqrt(var_a[i, j] * var_b[i, j]))))
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between every pair of the target and the 52 count features."""
    return pairwise_correlation(lake_typed(spark, root), CORRELATION_COLUMNS)


def _correlation_sql() -> str:
    from zonalytics.plans.lake import LAKE_OBSERVABILITY_SQL

    cols = ", ".join(CORRELATION_COLUMNS)
    return f"""
WITH t AS ({LAKE_OBSERVABILITY_SQL}),
r AS (SELECT row_number() OVER () AS rid, * FROM t),
l AS (UNPIVOT (SELECT rid, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in CORRELATION_COLUMNS)} FROM r)
      ON {cols} INTO NAME col VALUE v),
p AS (SELECT a.col AS col_a, b.col AS col_b, a.v AS va, b.v AS vb FROM l a JOIN l b USING (rid))
SELECT c.col_a, c.col_b,
  CASE WHEN count(p.va) >= 2 AND regr_sxx(p.vb, p.va) > 0 AND regr_syy(p.vb, p.va) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(p.vb, p.va) / sqrt(regr_sxx(p.vb, p.va) * regr_syy(p.vb, p.va)))) END AS r
FROM (SELECT x.c AS col_a, y.c AS col_b FROM (SELECT unnest([{', '.join(f"'{c}'" for c in CORRELATION_COLUMNS)}]) AS c) x,
      (SELECT unnest([{', '.join(f"'{c}'" for c in CORRELATION_COLUMNS)}]) AS c) y) c
LEFT JOIN p ON p.col_a = c.col_a AND p.col_b = c.col_b
GROUP BY c.col_a, c.col_b
"""


CORRELATION_MATRIX_SQL = _correlation_sql()


def rank_target_correlations_of(corr: DataFrame) -> DataFrame:
    target = corr.where(F.col("col_b") == LABEL).select(F.col("col_a").alias("column_name"), "r")
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last("r"), "column_name")
    return target.withColumn("rank", F.row_number().over(w).cast("int"))


def rank_target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Columns ranked by signed correlation with the theft count, the target first."""
    return rank_target_correlations_of(correlation_matrix(spark, root))


RANK_TARGET_CORRELATIONS_SQL = f"""
WITH cm AS ({CORRELATION_MATRIX_SQL})
SELECT col_a AS column_name, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, col_a) AS INT) AS rank
FROM cm WHERE col_b = '{LABEL}'
"""


def prune_correlated_of(corr: DataFrame, threshold: float = PRUNE_THRESHOLD) -> DataFrame:
    """Drops a feature when an earlier feature (kept or not) has |r| above ``threshold``."""
    spark = corr.sparkSession
    positions = spark.createDataFrame([(c, i + 1) for i, c in enumerate(COUNT_FEATURES)], "column_name string, position int")
    pa = positions.select(F.col("column_name").alias("col_a"), F.col("position").alias("pa"))
    pb = positions.select(F.col("column_name").alias("col_b"), F.col("position").alias("pb"))
    strong = (
        corr.join(F.broadcast(pa), "col_a")
        .join(F.broadcast(pb), "col_b")
        .where((F.col("pa") < F.col("pb")) & (F.abs("r") > threshold))
        .select(F.col("col_b").alias("column_name"))
        .distinct()
        .withColumn("dropped", F.lit(True))
    )
    return positions.join(strong, "column_name", "left").select(
        "column_name", "position", F.col("dropped").isNull().alias("kept")
    )


def prune_correlated(spark: SparkSession, root: str) -> DataFrame:
    """Count features kept after dropping those correlated above 0.9 with an earlier one."""
    return prune_correlated_of(correlation_matrix(spark, root))


PRUNE_CORRELATED_SQL = (
    f"WITH cm AS ({CORRELATION_MATRIX_SQL}), pos AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(COUNT_FEATURES))
    + """) t(column_name, position))
SELECT p.column_name, p.position, NOT EXISTS (
  SELECT 1 FROM cm JOIN pos pa ON pa.column_name = cm.col_a
  WHERE cm.col_b = p.column_name AND pa.position < p.position AND abs(cm.r) > 0.9
) AS kept FROM pos p"""
)
