"""Weekly zone forecast: graph signal -> diffusion features -> gated cell -> test predictions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators.forecast import predict_cell, train_cell
from zonalytics.plans.common import read_zones
from zonalytics.plans.graph import node_numbers
from zonalytics.plans.panel import (
    LAG_WIDTH,
    diffusion_features_of,
    graph_signal_of,
    lag_windows,
    node_edges,
    snapshot_mse_of,
    snapshot_split,
)
from zonalytics.session import checkpoint_dir, fresh_output, materialize
from zonalytics.sources.tables import write_json

HIDDEN = 32
EPOCHS = 200
LEARNING_RATE = 0.01
DIFFUSION_ORDER = 2


def forecast_frame(spark: SparkSession, root: str, k: int = DIFFUSION_ORDER) -> tuple[DataFrame, int]:
    """(snapshot, node, split, f, y): hops 0..k-1 of the lag features side by side."""
    zones = read_zones(spark, root)
    windows = materialize(lag_windows(spark, root))
    signal = graph_signal_of(windows, node_numbers(zones))
    hops = diffusion_features_of(signal, node_edges(zones), hops=k)
    wide = hops.groupBy("snapshot", "node").agg(F.sort_array(F.collect_list(F.struct("hop", "f"))).alias("h"))
    feats = wide.select("snapshot", "node", F.flatten(F.transform("h", lambda s: s["f"])).alias("f"))
    split = snapshot_split(windows)
    frame = (
        signal.select("snapshot", "node", F.col("y").cast("double").alias("y"), F.col("y").alias("y_count"))
        .join(feats, ["snapshot", "node"])
        .join(F.broadcast(split), "snapshot")
    )
    return frame, LAG_WIDTH * k


def graph_forecast(
    spark: SparkSession,
    root: str,
    k: int = DIFFUSION_ORDER,
    epochs: int = EPOCHS,
    hidden: int = HIDDEN,
    lr: float = LEARNING_RATE,
) -> DataFrame:
    """Trains the graph forecaster on train snapshots and predicts the test snapshots.

    The windowed signal is checkpointed once and reused by every epoch. Writes the model
    weights with the feature scaling, and the test MSE in its row-wise and all-pairs forms.
    """
    frame, n_in = forecast_frame(spark, root, k)
    n_parts = max(spark.sparkContext.defaultParallelism, 1)
    frame = materialize(frame)
    # The epochs read only (f, y) of the training rows. A reliable checkpoint in the
    # shared checkpoint folder keeps exactly that and cuts the lineage, so each of the
    # many epoch jobs plans against a plain scan instead of the whole feature pipeline.
    checkpoint_dir(spark)
    train = frame.where(F.col("split") == "train").select("f", "y").repartition(n_parts).checkpoint()
    weights, scaling = train_cell(train, n_in, hidden=hidden, epochs=epochs, lr=lr)
    test = frame.where(F.col("split") == "test")
    preds = predict_cell(test, weights, scaling, n_in, ["snapshot", "node", "y_count", "y"])
    out = fresh_output(spark, "graph_forecast")
    model = {
        "hidden": hidden,
        "diffusion_order": k,
        "weights": weights.flat().tolist(),
        "feature_mean": scaling["mean"].tolist(),
        "feature_sd": scaling["sd"].tolist(),
        "target_mean": scaling["y_mean"],
        "target_sd": scaling["y_sd"],
    }
    write_json(spark.createDataFrame([(json.dumps(model),)], "model string"), f"{out}/model")
    stored = preds.select(
        F.col("snapshot").cast("int").alias("snapshot"), F.col("node").cast("int").alias("node"), F.col("y_count").alias("y"), "y_hat"
    )
    stored.write.parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    write_json(snapshot_mse_of(result.select("snapshot", F.col("y").cast("double").alias("y"), "y_hat")), f"{out}/test_mse")
    return result


def forecast_series(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the actual and predicted test series of the forecaster, in time order."""
    preds = graph_forecast(spark, root)
    nodes = node_numbers(read_zones(spark, root)).select("node", "zone_key")
    series = preds.join(F.broadcast(nodes), "node").groupBy("zone_key", "node").agg(
        F.sort_array(F.collect_list(F.struct("snapshot", "y", "y_hat"))).alias("s")
    )
    return series.select(
        "zone_key",
        "node",
        F.transform("s", lambda e: e["snapshot"]).alias("snapshots"),
        F.transform("s", lambda e: e["y"]).alias("actual"),
        F.transform("s", lambda e: e["y_hat"]).alias("predicted"),
    )
