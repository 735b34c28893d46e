"""Incidents near city assets: stops, cameras, lamps, cycle and bus routes, creeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import usable
from zonalytics.operators.proximity import count_near_paths
from zonalytics.schema import METRES_PER_DEGREE
from zonalytics.session import materialize
from zonalytics.sources.tables import read_table, read_thefts

NEAR_METRES = 100.0


def asset_paths(points: DataFrame, lines: DataFrame) -> DataFrame:
    """All assets as paths: layer, asset_id and path (null without a position)."""
    place = F.when(usable("x") & usable("y"), F.array(F.struct("x", "y")))
    lines = lines.select("layer", F.col("line_id").alias("asset_id"), F.when(F.size("geometry") > 0, F.col("geometry")).alias("path"))
    return points.select("layer", F.col("point_id").alias("asset_id"), place.alias("path")).unionByName(lines)


def thefts_near_assets(spark: SparkSession, root: str, metres: float = NEAR_METRES) -> DataFrame:
    """Per asset, the incidents within 100 metres (0 when there are none).

    Distances are planar, with one degree as 110,600 metres on both axes. Assets of one shape
    and position are counted together.
    """
    assets = asset_paths(read_table(spark, root, "point_features"), read_table(spark, root, "line_features"))
    shapes = assets.where("path is not null").groupBy("path").agg(F.count(F.lit(1)).alias("uses"))
    shapes = materialize(shapes.select(F.monotonically_increasing_id().alias("id"), "path"), "asset_shapes")
    thefts = read_thefts(spark, root).select("longitud", "latitud")
    counts = count_near_paths(thefts, shapes, metres / METRES_PER_DEGREE, "longitud", "latitud")
    counted = assets.join(shapes.join(counts, "id").select("path", "n"), "path", "left")
    return counted.select("layer", "asset_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_thefts"))


# Every segment against every theft inside its box.
THEFTS_NEAR_ASSETS_SQL = """
WITH t AS (
  SELECT longitud AS px, latitud AS py, count(*) AS n FROM thefts
  WHERE NOT isnan(longitud) AND NOT isnan(latitud) GROUP BY ALL
),
a AS (
  SELECT layer, point_id AS asset_id, [{'x': x, 'y': y}] AS path FROM point_features WHERE NOT isnan(x) AND NOT isnan(y)
  UNION ALL SELECT layer, line_id, geometry FROM line_features
),
s AS (
  SELECT layer, asset_id, path[i].x AS x1, path[i].y AS y1,
         path[least(i + 1, len(path))].x - path[i].x AS dx, path[least(i + 1, len(path))].y - path[i].y AS dy
  FROM a, range(1, greatest(len(path) - 1, 1) + 1) r(i) WHERE len(path) > 0
),
near AS (
  SELECT DISTINCT s.layer, s.asset_id, t.px, t.py, t.n FROM s JOIN t
    ON t.px BETWEEN least(x1, x1 + dx) - 0.001 AND greatest(x1, x1 + dx) + 0.001
   AND t.py BETWEEN least(y1, y1 + dy) - 0.001 AND greatest(y1, y1 + dy) + 0.001
  WHERE 110600 * sqrt(
    pow(x1 + dx * greatest(0, least(1, coalesce(((px - x1) * dx + (py - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0))) - px, 2)
    + pow(y1 + dy * greatest(0, least(1, coalesce(((px - x1) * dx + (py - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0))) - py, 2)) <= 100
),
every AS (SELECT layer, point_id AS asset_id FROM point_features UNION ALL SELECT layer, line_id FROM line_features)
SELECT layer, asset_id, CAST(coalesce(n, 0) AS BIGINT) AS n_thefts
FROM every LEFT JOIN (SELECT layer, asset_id, sum(n) AS n FROM near GROUP BY ALL) USING (layer, asset_id)
"""
