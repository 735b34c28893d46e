"""Brute-force SQL fragments shared by the brute-force SQL of the jobs.

They state results by exhaustive comparison (every point against every polygon whose
box holds it), for DuckDB over small copies of the tables registered as views under
their table names. The Spark jobs compute the same results with grid-cell joins.
"""

# Zone edges: one row per edge of every ring (rings are closed), with zone_key.
ZONE_EDGES_SQL = """
zr AS (
  SELECT OBJECTID, COMUNA, COMUNA || '_' || BARRIO AS zone_key, unnest(geometry) AS ring FROM zones
),
ze AS (
  SELECT OBJECTID, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM zr, range(1, len(ring)) t(i)
),
zbox AS (
  SELECT OBJECTID, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
         min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
  FROM ze GROUP BY OBJECTID
),
zattr AS (SELECT DISTINCT OBJECTID, COMUNA, zone_key FROM zr)
"""


def point_hits_sql(points: str, polygons_edges: str = "ze", polygons_box: str = "zbox") -> str:
    """CTE ``hits(rid, OBJECTID)``: points (rid, px, py) inside polygons, border included."""
    return f"""
cand AS (
  SELECT p.rid, p.px, p.py, b.OBJECTID FROM {points} p JOIN {polygons_box} b
    ON p.px BETWEEN b.minx AND b.maxx AND p.py BETWEEN b.miny AND b.maxy
),
hits AS (
  SELECT c.rid, c.OBJECTID
  FROM cand c JOIN {polygons_edges} e ON c.OBJECTID = e.OBJECTID
  GROUP BY c.rid, c.OBJECTID
  HAVING bool_or((e.x2 - e.x1) * (c.py - e.y1) = (e.y2 - e.y1) * (c.px - e.x1)
                 AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
      OR sum(CASE WHEN (e.y1 > c.py) <> (e.y2 > c.py)
                   AND c.px < e.x1 + (c.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
              THEN 1 ELSE 0 END) % 2 = 1
)
"""


# Study-window incidents with a strict city longitude, numbered, as points.
STUDY_POINTS_SQL = """
pts AS (
  SELECT row_number() OVER () AS rid, fecha_hecho, latitud AS py, longitud AS px
  FROM thefts
  WHERE fecha_hecho >= TIMESTAMP '2018-01-01 00:00:00' AND fecha_hecho < TIMESTAMP '2023-01-01 00:00:00'
    AND longitud > -76 AND longitud < -75.4
    AND latitud IS NOT NULL AND NOT isnan(latitud)
)
"""

# Located study incidents with their zone attributes (keyed zones only).
LOCATED_SQL = (
    "WITH "
    + ZONE_EDGES_SQL
    + ","
    + STUDY_POINTS_SQL
    + ","
    + point_hits_sql("pts")
    + """,
located AS (
  SELECT p.rid, p.fecha_hecho, p.py AS latitud, p.px AS longitud, h.OBJECTID, a.zone_key, a.COMUNA
  FROM hits h JOIN pts p USING (rid) JOIN zattr a USING (OBJECTID)
  WHERE a.zone_key IS NOT NULL
)
"""
)
