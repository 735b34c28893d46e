"""Splits, least squares, metrics, tree models, registry jobs, forecaster and streams."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonalytics.operators.forecast import CellWeights, cell_gradient
from zonalytics.operators.ml import least_squares, regression_metrics_of, seeded_split
from zonalytics.plans import models, registry, streams
from zonalytics.plans.correlation import pairwise_correlation
from zonalytics.plans.streams import served_models, served_prediction, stream_score_capture
from zonalytics.streaming.scoring import captured, captured_rows, parse_body, quarantined_rows, read_scored, score_and_capture


def test_split_sizes_match_brute_force_sql(check, small_root, data_dir):
    for root in (small_root, str(data_dir / "odd")):
        check(models.train_test_split, models.TRAIN_TEST_SPLIT_SQL, root)
        check(models.three_way_split, models.THREE_WAY_SPLIT_SQL, root)


def test_seeded_split_is_exact_and_stable_with_many_copies(spark):
    rows = [(f"h{i % 7}", float(i % 7)) for i in range(200)] + [("hot", 1.0)] * 300
    df = spark.createDataFrame(rows, "row_hash string, label double")
    cuts = [lambda n: F.ceil(n * F.lit(0.3))]
    a = seeded_split(df, 12, cuts, ["test", "train"])
    b = seeded_split(df.repartition(7), 12, cuts, ["test", "train"])
    sizes = dict(a.groupBy("split").count().collect())
    assert sizes == {"test": 150, "train": 350}
    def parts(d):
        return sorted((r.row_hash, r.copy, r.split) for r in d.collect())

    assert parts(a) == parts(b)
    assert a.select("row_hash", "copy").distinct().count() == 500


def test_least_squares_matches_numpy_and_takes_min_norm(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3))
    x = np.hstack([x, x[:, :1]])  # a repeated column: the minimiser is not unique
    y = 2.0 + x @ np.array([1.0, -2.0, 0.5, 1.0]) + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([(row.tolist(), float(t)) for row, t in zip(x, y)], "features array<double>, label double")
    intercept, beta = least_squares(df.repartition(3), 4)
    xc = x - x.mean(axis=0)
    ref = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    assert beta == pytest.approx(ref, abs=1e-8)
    assert beta[0] == pytest.approx(beta[3], abs=1e-8)
    assert intercept == pytest.approx(y.mean() - x.mean(axis=0) @ ref, abs=1e-8)


def test_regression_metrics_by_hand(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    m = regression_metrics_of(df).first()
    e = np.array([1.0, 0.0, 2.0])
    assert m.mae == pytest.approx(1.0) and m.mse == pytest.approx((e**2).mean())
    assert m.r2 == pytest.approx(1 - 5.0 / 2.0) and m.sd_residual == pytest.approx(e.std())
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "label double, prediction double")
    assert regression_metrics_of(const).first().r2 is None


def test_prediction_baseline_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "p double")
    assert [r[0] for r in df.select(F.bround("p", 0).cast("long")).collect()] == [0, 2, 2]


def test_quality_gate_boundaries(spark):
    reports = [
        (1, '{"regression_metrics": {"r2_score": {"value": 0.25}}}'),
        (2, '{"regression_metrics": {"r2_score": {"value": 0.2501}}}'),
        (3, '{"regression_metrics": {"r2_score": {"value": NaN}}}'),
        (4, None),
        (5, '{"regression_metrics": {"mse": {"value": 3.0}}}'),
        (6, '{"regression_metrics": {"r2_score": {"value": 0.9'),
    ]
    df = spark.createDataFrame(reports, "package_id long, report string")
    got = {r.package_id: r.passed for r in registry.quality_gate_of(df).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False, 6: False}


def test_latest_approved_breaks_ties(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "g", 1, "Approved", t, "p1"),
        (2, "g", 2, "Approved", t, "p2"),
        (3, "g", 3, "Rejected", t + dt.timedelta(days=1), "p3"),
        (4, "h", 1, "PendingManualApproval", t, "p4"),
    ]
    df = spark.createDataFrame(rows, "package_id long, group_name string, version int, status string, created_at timestamp_ntz, model_path string")
    assert [(r.group_name, r.package_id) for r in registry.latest_approved_of(df).collect()] == [("g", 2)]
    assert [r.group_name for r in registry.groups_without_approval(df).collect()] == ["h"]


def test_cell_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    f = rng.normal(size=(9, 4))
    t = rng.normal(size=9)
    p = CellWeights.init(4, 5, seed=1)
    p.bz = rng.normal(size=5) * 0.1
    theta = p.flat()
    grad, _ = cell_gradient(f, t, p, 1.0 / 9)

    def loss(v):
        q = CellWeights.from_flat(v, 4, 5)
        _, sq = cell_gradient(f, t, q, 1.0 / 9)
        return sq / 9

    eps = 1e-6
    for i in rng.choice(theta.size, size=25, replace=False):
        step = np.zeros_like(theta)
        step[i] = eps
        numeric = (loss(theta + step) - loss(theta - step)) / (2 * eps)
        assert grad[i] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_forest_beats_the_mean(spark, data_dir):
    preds = models.fit_random_forest(spark, str(data_dir / "sf0.01"))
    assert regression_metrics_of(preds).first().r2 > 0.25


def test_body_parsing_and_capture_rule(spark):
    # Made-up request bodies for the test: well-formed, short, junk and wrong type.
    good = ",".join(["1"] * 53)
    rows = [
        (1, "prod", good, "text/csv"),
        (2, "staging", ",".join(["1"] * 52), "text/csv"),
        (3, "staging", good.replace("1", "x", 1), "text/csv"),
        (4, "staging", good, "application/json"),
        (5, "staging", None, "text/csv"),
    ]
    df = spark.createDataFrame(rows, "request_id long, endpoint string, body string, content_type string")
    ok, _ = parse_body()
    assert [r[0] for r in df.orderBy("request_id").select(ok).collect()] == [True, False, False, False, False]
    ids = spark.range(20000).select(F.col("id").alias("request_id"), F.lit("prod").alias("endpoint"))
    share = ids.where(captured(F.col("endpoint"), F.col("request_id"))).count() / 20000
    assert abs(share - 0.8) < 0.02


def test_capture_stream_restart_adds_no_duplicates(spark, tmp_path):
    # Made-up request log for the test, with one line repeated verbatim.
    t = dt.datetime(2024, 3, 1, 12)
    good = ",".join(["2"] * 53)
    rows = [(i, "staging", 1, t + dt.timedelta(minutes=i), "text/csv", good) for i in range(6)]
    rows.append(rows[0])
    rows.append((7, "prod", 1, t, "text/csv", "2,x"))
    schema = "request_id long, endpoint string, package_id long, received_at timestamp_ntz, content_type string, body string"
    src = tmp_path / "src"
    spark.createDataFrame(rows[:4], schema).coalesce(1).write.parquet(str(src / "a"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(str(src))

    def predict(rows):
        return rows.withColumn("prediction", F.aggregate("features", F.lit(0.0), lambda acc, v: acc + v))

    out = str(tmp_path / "out")
    score_and_capture(stream, predict, out, str(tmp_path / "ck"))
    spark.createDataFrame(rows[4:], schema).coalesce(1).write.parquet(str(src / "b"))
    stream2 = spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(str(src))
    score_and_capture(stream2, predict, out, str(tmp_path / "ck"))
    sink = read_scored(spark, out)
    got = captured_rows(sink).where("parse_ok").collect()
    assert sorted(r.request_id for r in got) == [0, 1, 2, 3, 4, 5]
    assert {r.prediction for r in got} == {106.0}
    assert [(r.request_id, r.body) for r in quarantined_rows(sink).collect()] == [(7, "2,x")]


def test_requests_are_scored_by_the_package_that_served_them(spark, tmp_path):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor

    rows = spark.range(60).select(F.array_repeat(F.col("id").cast("double"), 53).alias("features"), (F.col("id") % 7 * 1.0).alias("label"))
    vectors = rows.withColumn("fv", array_to_vector("features"))
    fitted = {p: GBTRegressor(featuresCol="fv", maxIter=2, maxDepth=p, seed=1).fit(vectors) for p in (1, 3)}
    for package, model in fitted.items():
        model.write().save(str(tmp_path / str(package)))
    paths = [(p, str(tmp_path / str(p))) for p in (1, 2, 3)] + [(4, "nowhere://models/4"), (5, str(tmp_path / "1"))]
    registry_rows = spark.createDataFrame(paths, "package_id long, model_path string")
    requests = rows.select("features", F.explode(F.array(*[F.lit(p).cast("long") for p in (1, 2, 3, 4)])).alias("package_id"))
    found = served_models(registry_rows, requests)
    assert set(found) == {1, 3}
    unparsed = requests.limit(4).select(F.lit(None).cast("array<double>").alias("features"), "package_id")
    got = served_prediction(found, 5.0, [1.0] + [0.0] * 52)(requests.unionByName(unparsed)).collect()
    want = {p: {r.features[0]: r.prediction for r in m.transform(vectors).collect()} for p, m in fitted.items()}
    assert len(got) == 244
    for r in got:
        if r.features is not None:
            assert r.prediction == (want[r.package_id][r.features[0]] if r.package_id in want else 5 + r.features[0])


def test_each_kind_of_store_is_tried_once(spark, monkeypatch):
    tried = []
    found = streams.path_exists
    monkeypatch.setattr(streams, "path_exists", lambda spark, path: tried.append(path) or found(spark, path))
    packages = spark.range(40).select(F.col("id").alias("package_id"), F.format_string("nowhere://models/%d", "id").alias("model_path"))
    assert served_models(packages, packages) == {} and len(tried) == 1


def test_small_files_share_a_batch(spark, tmp_path):
    spark.range(40).repartition(5).write.parquet(str(tmp_path / "lines.parquet"))
    stream = streams.table_stream(spark, str(tmp_path), "lines").writeStream.option("checkpointLocation", str(tmp_path / "ck"))
    query = stream.trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [40]


def test_constant_column_has_no_correlation(spark):
    rows = [(0.1, float(i % 3), 2.0 * (i % 3) if i else None) for i in range(7)]
    got = {(r.col_a, r.col_b): r.r for r in pairwise_correlation(spark.createDataFrame(rows, "a double, b double, c double"), list("abc")).collect()}
    assert all(got[k] is None for k in got if "a" in k)
    assert got["b", "c"] == pytest.approx(1.0) and got["b", "b"] == pytest.approx(1.0)


def test_builds_get_new_versions_and_scoring_registers_nothing(spark, small_root, tmp_path):
    path = str(tmp_path / "registry")
    for _ in range(2):
        registry.build_model(spark, small_root, threshold=-1e9, registry_path=path)
    rows = spark.read.parquet(path).orderBy("version").collect()
    assert rows[1].version == rows[0].version + 1 and rows[1].package_id == rows[0].package_id + 1
    taken = {r.package_id for r in spark.read.parquet(f"{small_root}/model_registry.parquet").collect()}
    assert not taken & {r.package_id for r in rows}
    assert registry.batch_score(spark, small_root, registry_path=path).count() > 0
    assert spark.read.parquet(path).count() == 2


def test_capture_is_the_same_for_a_file_and_a_folder(spark, small_root, tmp_path):
    for name in ("score_requests", "zone_stats_raw", "model_registry"):
        spark.read.parquet(f"{small_root}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    file, folder = (sorted(map(str, stream_score_capture(spark, root).drop("prediction").collect())) for root in (small_root, str(tmp_path)))
    assert file and file == folder


def test_failed_gate_raises_unless_the_row_is_asked_for(spark, small_root, tmp_path):
    own = str(tmp_path / "registry")
    with pytest.raises(registry.GateFailedError):
        registry.train_and_register(spark, small_root, threshold=2.0, registry_path=own)
    row = registry.train_and_register(spark, small_root, threshold=2.0, registry_path=own, fail_on_gate=False).first()
    assert (row.passed, row.status, row.group_name) == (False, None, "theft-count-aaa")
    assert not (tmp_path / "registry").exists()
