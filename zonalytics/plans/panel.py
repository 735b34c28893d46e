"""Time-series jobs over the zone x week panel: standardisation, lag windows, splits, graph signal.

Windows are always partitioned: by zone (bounded by the number of weeks) or by
period/snapshot (bounded by the number of zones). Only the list of distinct periods,
whose size is set by the calendar, is ordered as one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.plans.common import read_zones
from zonalytics.plans.graph import edge_index_of, node_numbers, zone_edges
from zonalytics.plans.incidents import WEEKLY_PANEL_SQL, weekly_panel
from zonalytics.session import materialize

LAG_WIDTH = 4
TRAIN_FRACTION = 0.8
DIFFUSION_HOPS = 2


def period_numbers(panel: DataFrame) -> DataFrame:
    """Distinct periods numbered t = 0..T-1 in (year, week) order."""
    periods = panel.select(
        F.col("period"), F.split("period", "_").getItem(0).cast("int").alias("anio"), F.col("semana")
    ).distinct()
    return periods.withColumn("t", (F.row_number().over(Window.orderBy("anio", "semana")) - 1).cast("int"))


def standardize_by_period_of(panel: DataFrame) -> DataFrame:
    w = Window.partitionBy("period")
    mean = F.avg("casos").over(w)
    sd = F.stddev_pop("casos").over(w)
    return panel.select(
        "zone_key", "period", F.when(sd == 0, F.lit(0.0)).otherwise((F.col("casos") - mean) / sd).alias("z")
    )


def standardize_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Z-score of each zone's weekly count against all zones in the same week."""
    return standardize_by_period_of(weekly_panel(spark, root))


def lag_windows_of(panel: DataFrame, width: int = LAG_WIDTH) -> DataFrame:
    """Sliding windows per zone: ``width`` consecutive counts as x, the next as y."""
    numbered = panel.join(F.broadcast(period_numbers(panel).select("period", "t")), "period")
    w = Window.partitionBy("zone_key").orderBy("t")
    lags = [F.lag("casos", width - i).over(w) for i in range(width)]
    windows = numbered.select("zone_key", "t", F.array(*lags).alias("x"), F.col("casos").alias("y"))
    return windows.where(F.col("t") >= width).select(
        "zone_key", (F.col("t") - width).cast("int").alias("snapshot"), "x", "y"
    )


def lag_windows(spark: SparkSession, root: str) -> DataFrame:
    """Four weeks of counts as features and the fifth as target, per zone and position."""
    return lag_windows_of(weekly_panel(spark, root))


def snapshot_split(windows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Snapshot -> 'train' for the first floor(fraction * S) snapshots, else 'test'."""
    snaps = windows.select("snapshot").distinct()
    total = snaps.agg(F.count(F.lit(1)).alias("S")).withColumn("_k", F.lit(1))
    return (
        snaps.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select(
            "snapshot",
            F.when(F.col("snapshot") < F.floor(F.col("S") * F.lit(fraction)), F.lit("train"))
            .otherwise(F.lit("test"))
            .alias("split"),
        )
    )


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """The first eighty percent of window snapshots train, the rest test."""
    return snapshot_split(lag_windows(spark, root))


def snapshot_mse_of(predictions: DataFrame) -> DataFrame:
    """Mean over snapshots of the per-snapshot MSE, row-wise and in the all-pairs form.

    The all-pairs form is the mean of (y_hat_i - y_j)^2 over every pair of rows of a
    snapshot, computed without forming the pairs as
    var_pop(y_hat) + var_pop(y) + (mean(y_hat) - mean(y))^2.
    """
    per = predictions.groupBy("snapshot").agg(
        F.avg(F.pow(F.col("y_hat") - F.col("y"), 2)).alias("mse_row"),
        (
            F.var_pop("y_hat") + F.var_pop("y") + F.pow(F.avg("y_hat") - F.avg("y"), 2)
        ).alias("mse_pairs"),
    )
    means = per.agg(F.avg("mse_row").alias("row"), F.avg("mse_pairs").alias("all_pairs"))
    return means.select(
        F.explode(
            F.array(
                F.struct(F.lit("row").alias("mode"), F.col("row").alias("mse")),
                F.struct(F.lit("all_pairs").alias("mode"), F.col("all_pairs").alias("mse")),
            )
        ).alias("m")
    ).select("m.*")


def snapshot_mse(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error of the persistence forecast (last lag) on the test snapshots."""
    windows = lag_windows(spark, root)
    test = windows.join(snapshot_split(windows).where(F.col("split") == "test"), "snapshot", "left_semi")
    preds = test.select("snapshot", F.col("y").cast("double").alias("y"), F.element_at("x", -1).cast("double").alias("y_hat"))
    return snapshot_mse_of(preds)


def graph_signal_of(windows: DataFrame, nodes: DataFrame) -> DataFrame:
    signal = windows.join(F.broadcast(nodes.select("zone_key", "node")), "zone_key")
    return signal.select(
        F.col("snapshot").cast("int").alias("snapshot"),
        F.col("node").cast("int").alias("node"),
        "x",
        "y",
        F.count(F.lit(1)).over(Window.partitionBy("snapshot")).cast("int").alias("n_nodes"),
    )


def graph_signal(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's lag features and target aligned with the zone graph's node numbers."""
    zones = read_zones(spark, root)
    return graph_signal_of(lag_windows(spark, root), node_numbers(zones))


def node_edges(zones: DataFrame) -> DataFrame:
    return edge_index_of(zones, zone_edges(zones)).select("src_node", "dst_node")


def diffusion_features_of(signal: DataFrame, edges: DataFrame, hops: int = DIFFUSION_HOPS, width: int = LAG_WIDTH) -> DataFrame:
    """Random-walk neighbour means of the features for hops 0..hops-1.

    Hop 0 is x; hop h+1 of a node is the sum of hop h over its out-neighbours divided by its
    out-degree (zeros for a node with none). A neighbour without a signal row adds nothing
    but still counts in the out-degree. Each hop is one join and one grouped sum.
    """
    # The signal feeds every hop and the node list: compute it once.
    signal = materialize(signal.select("snapshot", "node", "x"))
    current = signal.select("snapshot", "node", F.transform("x", lambda v: v.cast("double")).alias("f"))
    out = [current.withColumn("hop", F.lit(0))]
    nodes = signal.select("snapshot", "node")
    degree = edges.groupBy("src_node").agg(F.count(F.lit(1)).alias("degree"))
    edges = materialize(edges.join(degree, "src_node"))
    for hop in range(1, hops):
        spread = (
            edges.join(current.withColumnRenamed("node", "dst_node"), "dst_node")
            .groupBy("snapshot", F.col("src_node").alias("node"))
            .agg(*[F.sum(F.col("f")[i] / F.col("degree")).alias(f"f{i}") for i in range(width)])
            .select("snapshot", "node", F.array(*[F.col(f"f{i}") for i in range(width)]).alias("f"))
        )
        zeros = F.array(*[F.lit(0.0) for _ in range(width)])
        current = nodes.join(spread, ["snapshot", "node"], "left").select(
            "snapshot", "node", F.coalesce(F.col("f"), zeros).alias("f")
        )
        out.append(current.withColumn("hop", F.lit(hop)))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.select("snapshot", "node", F.col("hop").cast("int").alias("hop"), "f")


def diffusion_features(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour-averaged snapshot features for hops 0 and 1 over the zone graph."""
    zones = read_zones(spark, root)
    signal = graph_signal_of(lag_windows(spark, root), node_numbers(zones))
    return diffusion_features_of(signal, node_edges(zones))


def trim_periods_of(panel: DataFrame) -> DataFrame:
    """Drops the trailing periods that follow the last gap in the week sequence.

    Periods are ordered by (year, week); a gap is a step that is neither the next week
    of the same year nor week 1 after week 52/53. A sequence without a gap stays whole.
    """
    periods = period_numbers(panel)
    w = Window.orderBy("t")
    prev_anio = F.lag("anio").over(w)
    prev_semana = F.lag("semana").over(w)
    step_ok = ((F.col("anio") == prev_anio) & (F.col("semana") == prev_semana + 1)) | (
        (F.col("anio") == prev_anio + 1) & (F.col("semana") == 1) & (prev_semana >= 52)
    )
    flagged = periods.withColumn("gap", F.when(prev_anio.isNull() | step_ok, 0).otherwise(1))
    segmented = flagged.withColumn("segment", F.sum("gap").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = segmented.agg(F.max("segment").alias("last_segment"))
    tail = segmented.join(F.broadcast(last), F.col("segment") == F.col("last_segment"))
    dropped = tail.where("segment > 0").select("period")
    return panel.join(F.broadcast(dropped), "period", "left_anti")


def trim_periods(spark: SparkSession, root: str) -> DataFrame:
    """The weekly panel without trailing week labels that follow a gap."""
    return trim_periods_of(weekly_panel(spark, root))


def _panel_cte() -> str:
    return f"""WITH panel AS ({WEEKLY_PANEL_SQL}),
pers AS (SELECT DISTINCT period, CAST(split_part(period, '_', 1) AS INT) AS anio, semana FROM panel),
num AS (SELECT period, CAST(row_number() OVER (ORDER BY anio, semana) - 1 AS INT) AS t FROM pers),
win AS (
  SELECT zone_key, t - 4 AS snapshot,
    [lag(casos, 4) OVER w, lag(casos, 3) OVER w, lag(casos, 2) OVER w, lag(casos, 1) OVER w] AS x, casos AS y, t
  FROM panel JOIN num USING (period) WINDOW w AS (PARTITION BY zone_key ORDER BY t)
)"""


LAG_WINDOWS_SQL = _panel_cte() + "\nSELECT zone_key, CAST(snapshot AS INT) AS snapshot, x, y FROM win WHERE t >= 4"

STANDARDIZE_BY_PERIOD_SQL = """WITH panel AS (""" + WEEKLY_PANEL_SQL + """)
SELECT zone_key, period,
  CASE WHEN stddev_pop(casos) OVER (PARTITION BY period) = 0 THEN 0.0
       ELSE (casos - avg(casos) OVER (PARTITION BY period)) / stddev_pop(casos) OVER (PARTITION BY period) END AS z
FROM panel"""

TEMPORAL_SPLIT_SQL = _panel_cte() + """
, snaps AS (SELECT DISTINCT snapshot FROM win WHERE t >= 4)
SELECT CAST(snapshot AS INT) AS snapshot,
  CASE WHEN snapshot < floor(0.8 * (SELECT count(*) FROM snaps)) THEN 'train' ELSE 'test' END AS split
FROM snaps"""

SNAPSHOT_MSE_SQL = _panel_cte() + """
, snaps AS (SELECT DISTINCT snapshot FROM win WHERE t >= 4),
test AS (SELECT snapshot, CAST(y AS DOUBLE) AS y, CAST(x[4] AS DOUBLE) AS y_hat FROM win
         WHERE t >= 4 AND snapshot >= floor(0.8 * (SELECT count(*) FROM snaps))),
per AS (SELECT snapshot, avg((y_hat - y) ^ 2) AS mse_row,
          var_pop(y_hat) + var_pop(y) + (avg(y_hat) - avg(y)) ^ 2 AS mse_pairs FROM test GROUP BY snapshot)
SELECT 'row' AS mode, avg(mse_row) AS mse FROM per UNION ALL SELECT 'all_pairs', avg(mse_pairs) FROM per"""
