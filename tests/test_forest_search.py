"""Forest search by cut trees, cut boosted models, and the partial top-k of nearest places."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F
from zonalytics.operators.ml import first_rounds, with_vector
from zonalytics.operators.nearest import k_nearest, ranked_pairs
from zonalytics.plans import models


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 3)).round(2)
    y = x[:, 0] * 3 + np.where(x[:, 1] > 0, 5.0, 0.0) + rng.normal(scale=0.2, size=120)
    rows = [(i, [float(v) for v in r], float(t)) for i, (r, t) in enumerate(zip(x, y))]
    return with_vector(spark.createDataFrame(rows, "id int, features array<double>, label double").coalesce(1)).cache()


def _mse(pred) -> float:
    return RegressionEvaluator(labelCol="label", metricName="mse").evaluate(pred)


def test_grid_search_scores_every_setting_once(spark, small_root):
    grid = {"max_depth": [5, 1], "num_trees": [3, 8], "feature_subset": ["all", "sqrt"]}
    rows = models.grid_search(spark, small_root, grid, folds=3).collect()
    assert {(r.max_depth, r.num_trees, r.feature_subset) for r in rows} == {(d, n, s) for d in (5, 1) for n in (3, 8) for s in ("all", "sqrt")}
    assert len(rows) == 8 and all(r.mean_cv_mse > 0 for r in rows)
    assert [r.mean_cv_mse for r in rows if r.is_best] == [min(r.mean_cv_mse for r in rows)]


def test_first_rounds_predict_like_a_shorter_fit(points):
    long, short = (models._boosted(max_iter=n, depth=3).fit(points) for n in (8, 3))
    cut = first_rounds(long, 3)
    assert cut.getNumTrees == 3
    both = cut.transform(points).select("id", "prediction").join(short.transform(points).select("id", F.col("prediction").alias("refit")), "id")
    assert both.where(F.abs(F.col("prediction") - F.col("refit")) > 1e-9).count() == 0


def test_nearest_candidates_are_cut_before_the_shuffle(spark):
    """The row number stands alone in its window, so each task keeps k candidates of a group."""
    candidates = spark.range(500).select(F.lit("a").alias("kind"), (F.col("id") / 1e6).alias("clat"), F.lit(0.0).alias("clon"), "id")
    queries = spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "b", 0.0, 0.0)], "q int, kind string, qlat double, qlon double")
    ranked = ranked_pairs(queries.join(candidates, "kind").withColumn("distance_m", F.abs(F.col("clat") - F.col("qlat"))), 3, "q", "kind", ["id"])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and "Partial" in plan
    found = k_nearest(queries, candidates, 3, "kind", "q", ["id"]).collect()
    assert sorted((r.q, r["rank"], r.id) for r in found) == [(1, 1, 0), (1, 2, 1), (1, 3, 2)]
