"""Regression jobs on the zone feature table: features, splits, fits, metrics and selection.

Model rows are the typed landed rows with a known target; the 52 counts and the zone
category form the feature vector, missing values read as 0. Training runs on Spark
MLlib over cached DataFrames; least squares aggregates its normal equations on
executors and solves the small system on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.operators.forest_search import search_forests
from zonalytics.operators.ml import (
    content_hash,
    first_rounds,
    least_squares,
    linear_prediction,
    regression_metrics_of,
    seeded_split,
    with_vector,
)
from zonalytics.plans.lake import type_to_contract
from zonalytics.schema import COUNT_FEATURES, LABEL, MODEL_FEATURES
from zonalytics.session import fresh_output, materialize
from zonalytics.sources.tables import read_table, write_delimited, write_json, write_parquet

SPLIT_SEED = 12
TEST_FRACTION = 0.3
THREE_WAY_SEED = 1729
MODEL_SEED = 42
# Per-task memory for split statistics of tree learners; small enough that every core
# of an executor can train at once inside a modest heap.
TREE_MEMORY_MB = 32
GATE_THRESHOLD = 0.25
HACIENDA_FEATURES = [
    "nro_hacienda_servicios",
    "nro_hacienda_comercio",
    "nro_hacienda_industria",
    "nro_hacienda_financiero",
    "nro_hacienda_trat_especial",
]
DEFAULT_GROUP = "theft-count-aaa"

# Random forest grid searched by cross-validation (depth 30 stands for unlimited).
FOREST_GRID = {"max_depth": [30, 3, 7], "num_trees": [100, 250, 500], "feature_subset": ["all", "sqrt", "log2"]}


# ----------------------------------------------------------------------------- rows


def model_rows_of(raw: DataFrame) -> DataFrame:
    """(row_hash, label, features) for typed rows with a target; null features read as 0."""
    typed = type_to_contract(raw).where(F.col(LABEL).isNotNull())
    rows = typed.select(
        F.col(LABEL).cast("double").alias("label"),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MODEL_FEATURES]).alias("features"),
    )
    return rows.select(content_hash("label", "features").alias("row_hash"), "label", "features")


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    return model_rows_of(read_table(spark, root, "zone_stats_raw"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Label and the 53-value feature vector of every model row (repeats kept)."""
    return model_rows(spark, root).select("label", "features")


def standardize_fit(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each model feature, for z-scaling."""
    rows = model_rows(spark, root)
    stats = rows.agg(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(len(MODEL_FEATURES))],
        *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(len(MODEL_FEATURES))],
    )
    return stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd"))
                    for i, c in enumerate(MODEL_FEATURES)
                ]
            )
        ).alias("s")
    ).select("s.*")


def train_test_rows(rows: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Seeded split: the first ceil(0.3 n) rows of the shuffle test, the rest train."""
    return seeded_split(rows, seed, [lambda n: F.ceil(n * F.lit(test_fraction))], ["test", "train"])


def three_way_rows(rows: DataFrame, seed: int = THREE_WAY_SEED) -> DataFrame:
    """Seeded split: int(0.8 n) train, then int(0.9 n) - int(0.8 n) validation, rest test."""
    return seeded_split(
        rows,
        seed,
        [lambda n: F.floor(n * F.lit(0.8)), lambda n: F.floor(n * F.lit(0.9))],
        ["train", "validation", "test"],
    )


def _split_sizes(parts: DataFrame, names: list[str]) -> DataFrame:
    counts = parts.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    spark = parts.sparkSession
    frame = spark.createDataFrame([(n,) for n in names], "split string")
    return frame.join(counts, "split", "left").select("split", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the seeded 70/30 split of the model rows."""
    return _split_sizes(train_test_rows(model_rows(spark, root)), ["train", "test"])


def three_way_split(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the seeded 80/10/10 split of the model rows."""
    return _split_sizes(three_way_rows(model_rows(spark, root)), ["train", "validation", "test"])


_MODEL_ROWS_CTE = (
    "WITH mr AS (SELECT * FROM zone_stats_raw WHERE TRY_CAST(trunc(TRY_CAST(trim(nro_casos, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) "
    "AS DECIMAL(38, 18))) AS INT) IS NOT NULL), n AS (SELECT count(*) AS n FROM mr) "
)
TRAIN_TEST_SPLIT_SQL = (
    _MODEL_ROWS_CTE
    + "SELECT 'test' AS split, CAST(ceil(0.3 * n) AS BIGINT) AS n_rows FROM n "
    + "UNION ALL SELECT 'train', CAST(n - ceil(0.3 * n) AS BIGINT) FROM n"
)
THREE_WAY_SPLIT_SQL = (
    _MODEL_ROWS_CTE
    + "SELECT 'train' AS split, CAST(floor(0.8 * n) AS BIGINT) AS n_rows FROM n "
    + "UNION ALL SELECT 'validation', CAST(floor(0.9 * n) - floor(0.8 * n) AS BIGINT) FROM n "
    + "UNION ALL SELECT 'test', CAST(n - floor(0.9 * n) AS BIGINT) FROM n"
)


# ----------------------------------------------------------------------------- linear


def linear_fit(rows: DataFrame) -> tuple[float, np.ndarray]:
    return least_squares(rows, len(MODEL_FEATURES))


def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients (with intercept) of the target on all model features."""
    intercept, coefs = linear_fit(model_rows(spark, root))
    terms = [("intercept", intercept)] + [(c, float(b)) for c, b in zip(MODEL_FEATURES, coefs)]
    return spark.createDataFrame(terms, "term string, coef double")


def linear_predictions(spark: SparkSession, root: str) -> DataFrame:
    rows = model_rows(spark, root)
    intercept, coefs = linear_fit(rows)
    return rows.withColumn("prediction", linear_prediction("features", intercept, coefs))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of the least-squares fit applied to every model row."""
    return regression_metrics_of(linear_predictions(spark, root))


def prediction_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring baseline: estimate rounded half to even, raw estimate and label."""
    preds = linear_predictions(spark, root)
    return preds.select(
        F.bround("prediction", 0).cast("long").alias("prediction"), F.col("prediction").alias("probability"), "label"
    )


def metrics_report_of(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        F.struct(
            F.struct(F.col("mse").alias("value"), F.col("sd_residual").alias("standard_deviation")).alias("mse"),
            F.struct(F.col("r2").alias("value")).alias("r2_score"),
        ).alias("regression_metrics")
    )


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """The nested evaluation report of the least-squares run, written as JSON."""
    report = metrics_report_of(regression_metrics(spark, root))
    path = write_json(report, fresh_output(spark, "metrics_report"))
    return spark.read.schema(report.schema).json(path)


# ----------------------------------------------------------------------------- trees


def _forest(num_trees: int = 100, max_depth: int = 7, subset: str = "all", seed: int = MODEL_SEED) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="fv",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=subset,
        impurity="variance",
        maxMemoryInMB=TREE_MEMORY_MB,
        seed=seed,
    )


def _split_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    parts = with_vector(train_test_rows(model_rows(spark, root)))
    return parts.where(F.col("split") == "train"), parts.where(F.col("split") == "test")


def _scored(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("row_hash", "label", "prediction")


def fit_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Regression tree of depth 5 on the training split; predictions for the test split."""
    train, test = _split_frames(spark, root)
    model = DecisionTreeRegressor(featuresCol="fv", labelCol="label", maxDepth=5, maxMemoryInMB=TREE_MEMORY_MB, seed=MODEL_SEED).fit(train)
    return _scored(model, test)


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (100 trees, depth 7, all features per split) scored on the test split."""
    train, test = _split_frames(spark, root)
    return _scored(_forest().fit(train), test)


def _boosted(max_iter: int = 50, depth: int = 6, step: float = 0.3, min_rows: int = 1) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="fv",
        labelCol="label",
        lossType="squared",
        maxDepth=depth,
        maxIter=max_iter,
        stepSize=step,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        minInstancesPerNode=min_rows,
        maxMemoryInMB=TREE_MEMORY_MB,
        seed=MODEL_SEED,
    )


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Squared-error boosted trees (depth 6, row and column sampling 0.8) on the test split."""
    train, test = _split_frames(spark, root)
    return _scored(_boosted().fit(train), test)


def early_stopping_fit(train: DataFrame, validation: DataFrame, max_rounds: int = 150, patience: int = 10):
    """Boosted trees that stop after ``patience`` rounds without validation improvement.

    Rounds are grown in doubling budgets (20, 40, 80, ... up to ``max_rounds``): each
    budget is fitted, its validation error read after every round, and the search ends
    at the first run of ``patience`` non-improving rounds. The model is then cut after its
    best round.
    Returns (model, rounds used).
    """
    budget = min(20, max_rounds)
    while True:
        model = _boosted(max_iter=budget, depth=5, step=0.5, min_rows=3).fit(train)
        errors = model.evaluateEachIteration(validation, "squared")
        best, best_round, stopped = math.inf, 0, False
        for i, err in enumerate(errors):
            if err < best:
                best, best_round = err, i
            elif i - best_round >= patience:
                stopped = True
                break
        if stopped or budget >= max_rounds:
            break
        budget = min(budget * 2, max_rounds)
    return first_rounds(model, best_round + 1), best_round + 1


def fit_early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees with validation early stopping on the three-way split; test predictions."""
    parts = materialize(with_vector(three_way_rows(model_rows(spark, root))))
    model, rounds = early_stopping_fit(parts.where(F.col("split") == "train"), parts.where(F.col("split") == "validation"))
    return _scored(model, parts.where(F.col("split") == "test")).withColumn("n_rounds", F.lit(rounds).cast("int"))


def r2_of(pred: DataFrame) -> float | None:
    return regression_metrics_of(pred).first()["r2"]


def grid_search(spark: SparkSession, root: str, grid: dict | None = None, folds: int = 5, parallelism: int = 5) -> DataFrame:
    """Cross-validated search over the forest grid, scored by mean squared error.

    Folds are cut from the training part by the same seeded ranking, so they do not
    depend on partitioning. Each tree grows in one task, or over the whole cluster when the
    table is large; then ``parallelism`` forests are fitted at a time.
    """
    grid = grid or FOREST_GRID
    train, _ = _split_frames(spark, root)
    folded = seeded_split(
        train.select("row_hash", "label", "features"),
        SPLIT_SEED + 1,
        [(lambda k: (lambda n: F.floor(n * F.lit(k / folds))))(k) for k in range(1, folds)],
        [str(k) for k in range(folds)],
    )
    folded = materialize(with_vector(folded.withColumn("fold", F.col("split").cast("int"))))

    def fit(rows: DataFrame, num_trees: int, max_depth: int, subset: str):
        return _forest(num_trees, max_depth, subset).setCacheNodeIds(True).fit(rows)

    scores = search_forests(folded, folds, ["row_hash", "copy"], fit, grid["max_depth"], grid["num_trees"], grid["feature_subset"], parallelism, MODEL_SEED)
    best = min(scores, key=scores.get)
    rows = [(*setting, error, setting == best) for setting, error in scores.items()]
    return spark.createDataFrame(rows, "max_depth int, num_trees int, feature_subset string, mean_cv_mse double, is_best boolean")


def _importances(model, names: list[str]) -> DataFrame:
    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray()
    frame = spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], "column_name string, importance double")
    return frame.withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("importance"), "column_name")).cast("int")
    )


def rank_importances(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importances of the fitted forest, ranked descending."""
    train, _ = _split_frames(spark, root)
    return _importances(_forest().fit(train), MODEL_FEATURES)


def _noise(row_hash: str, copy: str) -> F.Column:
    """Standard normal noise from a hash of the row id (Box-Muller), same on every run."""
    scale = 2147483648.0
    u1 = (F.pmod(F.xxhash64(F.col(row_hash), F.col(copy), F.lit(1)), F.lit(2147483647)) + 1) / scale
    u2 = F.pmod(F.xxhash64(F.col(row_hash), F.col(copy), F.lit(2)), F.lit(2147483647)) / scale
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def noise_probe_selection(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by forest importance against an added Gaussian noise column.

    One row per feature and for the probe: importance, rank and whether the feature
    ranks above the probe (kept) or below it (dropped).
    """
    train, _ = _split_frames(spark, root)
    probed = train.withColumn("features", F.concat("features", F.array(_noise("row_hash", "copy"))))
    names = MODEL_FEATURES + ["noise_probe"]
    model = _forest().fit(with_vector(probed))
    ranked = _importances(model, names)
    probe = F.max(F.when(F.col("column_name") == "noise_probe", F.col("rank"))).over(Window.partitionBy(F.lit(1)))
    return ranked.select("column_name", "importance", "rank", (F.col("rank") < probe).alias("kept"))


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Test R-squared of the forest with all features and without the five tax counts."""
    train, test = _split_frames(spark, root)
    keep = [i for i, c in enumerate(MODEL_FEATURES) if c not in HACIENDA_FEATURES]
    rows = [("all", len(MODEL_FEATURES), r2_of(_scored(_forest().fit(train), test)))]

    def subset(df: DataFrame) -> DataFrame:
        return with_vector(df.withColumn("features", F.array(*[F.col("features")[i] for i in keep])))

    rows.append(("without_hacienda", len(keep), r2_of(_scored(_forest().fit(subset(train)), subset(test)))))
    return spark.createDataFrame(rows, "feature_set string, n_features int, r2 double")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Linear, tree, forest and boosted models on one split; the best R-squared is flagged."""
    train, test = _split_frames(spark, root)
    intercept, coefs = linear_fit(train)
    preds = [
        ("linear", test.withColumn("prediction", linear_prediction("features", intercept, coefs))),
        ("decision_tree", DecisionTreeRegressor(featuresCol="fv", labelCol="label", maxDepth=5, maxMemoryInMB=TREE_MEMORY_MB, seed=MODEL_SEED).fit(train).transform(test)),
        ("random_forest", _forest().fit(train).transform(test)),
        ("boosted_trees", _boosted().fit(train).transform(test)),
    ]
    scored = None
    for name, p in preds:
        m = regression_metrics_of(p.select("label", "prediction")).select(F.lit(name).alias("model"), "mae", "mse", "r2")
        scored = m if scored is None else scored.unionByName(m)
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last("r2"), "model")
    return scored.withColumn("is_best", F.row_number().over(w) == 1)
