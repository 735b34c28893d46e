"""Zone feature jobs: asset points, nearby lines, buffered incidents and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.geometry import polygon_edges_sql, with_segment_distance
from zonalytics.operators.spatial import DEFAULT_CELL, broadcast_if_small, locate_points
from zonalytics.plans.common import read_zones, study_thefts, zone_index
from zonalytics.plans.oracle_sql import ZONE_EDGES_SQL, point_hits_sql
from zonalytics.plans.places import enrich_places
from zonalytics.schema import (
    LINE_LAYER_FEATURES,
    LINE_LAYERS,
    METRES_PER_DEGREE,
    PLACE_TYPE_FEATURES,
    POINT_LAYER_FEATURES,
    POINT_LAYERS,
)
from zonalytics.session import fresh_output, materialize
from zonalytics.sources.tables import read_delimited, read_table, read_thefts, write_delimited

CORRIDOR_METRES = 100.0
BUFFER_DEGREES = 0.001


def path_segments(lines: DataFrame) -> DataFrame:
    """One row per segment of each path; a one-vertex path is a zero-length segment."""
    with_n = lines.where(F.size("geometry") > 0).withColumn("_n", F.size("geometry"))
    idx = with_n.withColumn("_i", F.explode(F.sequence(F.lit(0), F.greatest(F.col("_n") - 2, F.lit(0)))))
    a = F.element_at("geometry", F.col("_i") + 1)
    b = F.element_at("geometry", F.least(F.col("_i") + 2, F.col("_n")))
    return idx.withColumn(
        "seg", F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))
    ).drop("_n", "_i")


def corridor_pairs(
    zones: DataFrame,
    lines: DataFrame,
    metres: float = CORRIDOR_METRES,
    cell: float = DEFAULT_CELL,
    partitions: int | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Distinct (OBJECTID, line_id, layer) whose path comes within ``metres`` of the zone.

    Distance is 0 when the path crosses or lies inside the region, else the least
    distance between path and boundary (degrees x 110,600 on both axes). Path segments
    (boxes padded by the radius) and zone edges meet in a cell equi-join; a pair is kept
    only in the cell holding the lower-left corner of the overlap of their boxes, so it
    is tested once. The exact distance is CPU-heavy on few bytes, so segments are spread
    over ``partitions`` tasks and the zone edges (a dimension) are broadcast when small.
    Paths lying wholly inside a zone are found by locating their first vertex, using
    ``index`` (a zone index built with the same cell) when the caller already has one.
    """
    spark = zones.sparkSession
    n_parts = partitions or max(spark.sparkContext.defaultParallelism * 2, 8)
    r = metres / METRES_PER_DEGREE
    c = float(cell)
    segs = (
        path_segments(lines.select("line_id", "layer", "geometry"))
        .repartition(n_parts, "line_id")
        .select(
            "line_id",
            "layer",
            "seg",
            (F.least("seg.x1", "seg.x2") - r).alias("sx0"),
            (F.greatest("seg.x1", "seg.x2") + r).alias("sx1"),
            (F.least("seg.y1", "seg.y2") - r).alias("sy0"),
            (F.greatest("seg.y1", "seg.y2") + r).alias("sy1"),
        )
    )
    segs = segs.select(
        "*", F.explode(F.sequence(F.floor(F.col("sx0") / c), F.floor(F.col("sx1") / c))).alias("bx")
    ).select("*", F.explode(F.sequence(F.floor(F.col("sy0") / c), F.floor(F.col("sy1") / c))).alias("by"))
    edges = zones.select("OBJECTID", F.explode(F.expr(polygon_edges_sql("geometry"))).alias("e")).select(
        "OBJECTID",
        "e",
        F.least("e.x1", "e.x2").alias("ex0"),
        F.greatest("e.x1", "e.x2").alias("ex1"),
        F.least("e.y1", "e.y2").alias("ey0"),
        F.greatest("e.y1", "e.y2").alias("ey1"),
    )
    edges = edges.select("*", F.explode(F.sequence(F.floor(F.col("ex0") / c), F.floor(F.col("ex1") / c))).alias("bx")).select(
        "*", F.explode(F.sequence(F.floor(F.col("ey0") / c), F.floor(F.col("ey1") / c))).alias("by")
    )
    edges, _ = broadcast_if_small(edges, row_bytes=120)
    owner = (F.col("bx") == F.floor(F.greatest("sx0", "ex0") / c)) & (F.col("by") == F.floor(F.greatest("sy0", "ey0") / c))
    boxes_meet = (
        (F.col("sx0") <= F.col("ex1"))
        & (F.col("sx1") >= F.col("ex0"))
        & (F.col("sy0") <= F.col("ey1"))
        & (F.col("sy1") >= F.col("ey0"))
    )
    candidates = segs.join(edges, ["bx", "by"]).where(boxes_meet & owner).select("OBJECTID", "line_id", "layer", "seg", "e")
    near = with_segment_distance(candidates, "seg", "e").where(F.col("d2") < r * r).select("OBJECTID", "line_id", "layer")
    starts = lines.where(F.size("geometry") > 0).select(
        "line_id", "layer", F.col("geometry")[0]["x"].alias("sx"), F.col("geometry")[0]["y"].alias("sy")
    )
    zones_index = index if index is not None else zone_index(zones, cell)
    inside = locate_points(starts, zones_index, "sx", "sy", cell).select("OBJECTID", "line_id", "layer")
    return near.unionByName(inside).distinct()


def corridor_join(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of zone and line feature (cycle route, bus route, creek) within 100 metres."""
    return corridor_pairs(read_zones(spark, root), read_table(spark, root, "line_features"))


def _point_segment_d2_sql(px: str, py: str, x1: str, y1: str, x2: str, y2: str) -> str:
    dx, dy = f"({x2} - {x1})", f"({y2} - {y1})"
    l2 = f"({dx} * {dx} + {dy} * {dy})"
    t = f"(CASE WHEN {l2} = 0 THEN 0.0 ELSE greatest(0.0, least(1.0, (({px} - {x1}) * {dx} + ({py} - {y1}) * {dy}) / {l2})) END)"
    return f"(pow({x1} + {t} * {dx} - {px}, 2) + pow({y1} + {t} * {dy} - {py}, 2))"


def _corridor_sql(radius_deg: float) -> str:
    r = repr(radius_deg)
    d2 = ", ".join(
        [
            _point_segment_d2_sql("bx1", "by1", "ax1", "ay1", "ax2", "ay2"),
            _point_segment_d2_sql("bx2", "by2", "ax1", "ay1", "ax2", "ay2"),
            _point_segment_d2_sql("ax1", "ay1", "bx1", "by1", "bx2", "by2"),
            _point_segment_d2_sql("ax2", "ay2", "bx1", "by1", "bx2", "by2"),
        ]
    )
    return (
        "WITH "
        + ZONE_EDGES_SQL
        + f""",
ls AS (
  SELECT line_id, layer, geometry[i].x AS x1, geometry[i].y AS y1,
         geometry[least(i + 1, len(geometry))].x AS x2, geometry[least(i + 1, len(geometry))].y AS y2
  FROM line_features, range(1, greatest(len(geometry) - 1, 1) + 1) t(i) WHERE len(geometry) > 0
),
lb AS (SELECT line_id, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
              min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy FROM ls GROUP BY line_id),
lcand AS (
  SELECT z.OBJECTID, l.line_id FROM zbox z JOIN lb l
    ON l.minx - {r} <= z.maxx AND l.maxx + {r} >= z.minx AND l.miny - {r} <= z.maxy AND l.maxy + {r} >= z.miny
),
o AS (
  SELECT c.OBJECTID, c.line_id, s.x1 AS ax1, s.y1 AS ay1, s.x2 AS ax2, s.y2 AS ay2,
         e.x1 AS bx1, e.y1 AS by1, e.x2 AS bx2, e.y2 AS by2
  FROM lcand c JOIN ls s ON s.line_id = c.line_id JOIN ze e ON e.OBJECTID = c.OBJECTID
),
near AS (
  SELECT DISTINCT OBJECTID, line_id FROM o
  WHERE (sign((ax2 - ax1) * (by1 - ay1) - (ay2 - ay1) * (bx1 - ax1)) * sign((ax2 - ax1) * (by2 - ay1) - (ay2 - ay1) * (bx2 - ax1)) < 0
         AND sign((bx2 - bx1) * (ay1 - by1) - (by2 - by1) * (ax1 - bx1)) * sign((bx2 - bx1) * (ay2 - by1) - (by2 - by1) * (ax2 - bx1)) < 0)
     OR least({d2}) < {r} * {r}
),
pts AS (SELECT line_id AS rid, geometry[1].x AS px, geometry[1].y AS py FROM line_features WHERE len(geometry) > 0),
"""
        + point_hits_sql("pts")
        + """,
pairs AS (SELECT OBJECTID, line_id FROM near UNION SELECT OBJECTID, rid FROM hits)
SELECT p.OBJECTID, p.line_id, l.layer FROM pairs p JOIN line_features l USING (line_id)
"""
    )


CORRIDOR_JOIN_SQL = _corridor_sql(CORRIDOR_METRES / METRES_PER_DEGREE)


def count_lines_of(zones: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per zone, distinct lines of each layer within the corridor (null when none)."""
    wide = pairs.groupBy("OBJECTID").pivot("layer", LINE_LAYERS).agg(F.count_distinct("line_id"))
    return zones.select("OBJECTID").join(wide, "OBJECTID", "left").select(
        "OBJECTID", *[F.col(layer).cast("long").alias(feature) for layer, feature in LINE_LAYER_FEATURES]
    )


def count_lines_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, cycle routes, bus routes and creeks within 100 metres."""
    zones = read_zones(spark, root)
    return count_lines_of(zones, corridor_pairs(zones, read_table(spark, root, "line_features")))


COUNT_LINES_PER_ZONE_SQL = (
    "WITH cj AS ("
    + CORRIDOR_JOIN_SQL
    + ") SELECT z.OBJECTID, "
    + ", ".join(
        f"CASE WHEN count_if(cj.layer = '{layer}') > 0 THEN count(DISTINCT CASE WHEN cj.layer = '{layer}' THEN cj.line_id END) END AS {feature}"
        for layer, feature in LINE_LAYER_FEATURES
    )
    + " FROM zones z LEFT JOIN cj USING (OBJECTID) GROUP BY z.OBJECTID"
)


def count_points_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, asset points of each of the 24 point layers inside it (null when none)."""
    zones = read_zones(spark, root)
    points = read_table(spark, root, "point_features").select("layer", "x", "y")
    located = locate_points(points, zone_index(zones), "x", "y")
    wide = located.groupBy("OBJECTID").pivot("layer", POINT_LAYERS).agg(F.count(F.lit(1)))
    return zones.select("OBJECTID").join(wide, "OBJECTID", "left").select(
        "OBJECTID", *[F.col(layer).cast("long").alias(f"nro_{layer}") for layer in POINT_LAYERS]
    )


COUNT_POINTS_PER_ZONE_SQL = (
    "WITH "
    + ZONE_EDGES_SQL
    + """,
pts AS (SELECT row_number() OVER () AS rid, layer, x AS px, y AS py FROM point_features
        WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),"""
    + point_hits_sql("pts")
    + """,
lp AS (SELECT h.OBJECTID, p.layer FROM hits h JOIN pts p USING (rid))
SELECT z.OBJECTID, """
    + ", ".join(
        f"CASE WHEN count_if(lp.layer = '{layer}') > 0 THEN count_if(lp.layer = '{layer}') END AS nro_{layer}"
        for layer in POINT_LAYERS
    )
    + " FROM zones z LEFT JOIN lp USING (OBJECTID) GROUP BY z.OBJECTID"
)


def within_buffer(spark: SparkSession, root: str, radius: float = BUFFER_DEGREES, cell: float = DEFAULT_CELL) -> DataFrame:
    """Per zone, incidents inside it or within ``radius`` degrees of its boundary."""
    zones = read_zones(spark, root)
    thefts = read_thefts(spark, root).select("latitud", "longitud")
    index = zone_index(zones, cell, pad=radius)
    located = locate_points(thefts, index, "longitud", "latitud", cell, pad=radius)
    counts = located.groupBy("OBJECTID").agg(F.count(F.lit(1)).alias("n_within"))
    return zones.select("OBJECTID").join(counts, "OBJECTID", "left").select(
        "OBJECTID", F.coalesce(F.col("n_within"), F.lit(0)).alias("n_within")
    )


def _within_buffer_sql(radius: float) -> str:
    r = repr(radius)
    return (
        "WITH "
        + ZONE_EDGES_SQL
        + f""",
pts AS (SELECT row_number() OVER () AS rid, latitud AS py, longitud AS px FROM thefts
        WHERE latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud)),
wide AS (SELECT OBJECTID, minx - {r} AS minx, maxx + {r} AS maxx, miny - {r} AS miny, maxy + {r} AS maxy FROM zbox),
"""
        + point_hits_sql("pts", "ze", "wide").replace("hits AS", "inreg AS")
        + f""",
nearb AS (
  SELECT c.rid, c.OBJECTID FROM cand c JOIN ze e ON c.OBJECTID = e.OBJECTID
  GROUP BY c.rid, c.OBJECTID
  HAVING min({_point_segment_d2_sql('c.px', 'c.py', 'e.x1', 'e.y1', 'e.x2', 'e.y2')}) <= {r} * {r}
),
hits AS (SELECT * FROM inreg UNION SELECT * FROM nearb)
SELECT z.OBJECTID, count(h.rid) AS n_within FROM zones z LEFT JOIN hits h USING (OBJECTID) GROUP BY z.OBJECTID
"""
    )


WITHIN_BUFFER_SQL = _within_buffer_sql(BUFFER_DEGREES)


def zone_features(spark: SparkSession, root: str) -> DataFrame:
    """The per-zone modelling table (see :func:`zone_feature_table`), not yet written."""
    zones = read_zones(spark, root)
    # One zone index serves both the tagged points and the line starts.
    index = materialize(zone_index(zones))
    thefts = study_thefts(read_thefts(spark, root)).select(
        F.lit("nro_casos").alias("tag"), F.col("longitud").alias("x"), F.col("latitud").alias("y")
    )
    assets = read_table(spark, root, "point_features").select(
        F.concat(F.lit("nro_"), F.col("layer")).alias("tag"), "x", "y"
    )
    type_to_feature = F.create_map(*[v for t, f in PLACE_TYPE_FEATURES for v in (F.lit(t), F.lit(f))])
    places = enrich_places(read_table(spark, root, "place_pages")).select(
        type_to_feature[F.col("tipo")].alias("tag"), F.col("longitud").alias("x"), F.col("latitud").alias("y")
    )
    tagged = thefts.unionByName(assets).unionByName(places)
    located = locate_points(tagged, index, "x", "y").where(F.col("zone_key").isNotNull())
    point_tags = ["nro_casos"] + POINT_LAYER_FEATURES + [f for _, f in PLACE_TYPE_FEATURES]
    counts = located.groupBy("zone_key").pivot("tag", point_tags).agg(F.count(F.lit(1)))
    lines = count_lines_of(zones, corridor_pairs(zones, read_table(spark, root, "line_features"), index=index))
    line_counts = (
        lines.join(zones.select("OBJECTID", "zone_key"), "OBJECTID")
        .where(F.col("zone_key").isNotNull())
        .groupBy("zone_key")
        .agg(*[F.sum(f).alias(f) for _, f in LINE_LAYER_FEATURES])
    )
    keyed = zones.where(F.col("zone_key").isNotNull()).groupBy("zone_key").agg(
        F.first("COMUNA").alias("COMUNA"), F.first("BARRIO").alias("BARRIO")
    )
    table = keyed.join(counts, "zone_key", "left").join(line_counts, "zone_key", "left")
    features = point_tags + [f for _, f in LINE_LAYER_FEATURES]
    return table.select(
        "zone_key",
        F.expr("try_cast(COMUNA AS INT)").alias("comuna"),
        F.expr("try_cast(BARRIO AS INT)").alias("barrio"),
        *[F.coalesce(F.col(f).cast("long"), F.lit(0)).alias(f) for f in features],
    )


def zone_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-zone modelling table: incident target plus asset, place and line counts.

    Incidents, asset points and places are tagged and located in one spatial join,
    then pivoted on the tag. Written as pipe-delimited text with header and returned as
    read back from that text with the table's own schema.
    """
    table = zone_features(spark, root)
    out = fresh_output(spark, "zone_feature_table")
    write_delimited(table, out, sep="|", header=True)
    return read_delimited(spark, out, schema=table.schema, sep="|", header=True)
