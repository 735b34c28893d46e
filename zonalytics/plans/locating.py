"""Incidents placed in zones by whatever they report: position, neighbourhood code or name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zonalytics.functions.columns import strip_ws, usable
from zonalytics.operators.spatial import regions_of_points
from zonalytics.plans.common import read_zones, zone_index
from zonalytics.plans.oracle_sql import ZONE_EDGES_SQL, point_hits_sql
from zonalytics.session import materialize
from zonalytics.sources.tables import read_thefts


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents and outer white space, inner white space as one space.

    Accents are the combining marks that are left after canonical decomposition, for which Spark
    has no function. Blank names are null.
    """

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join(letters.lower().split()) or None

    return names.map(plain)


def plain_code(code: str) -> Column:
    """A code without outer white space and leading zeros; null when it is blank."""
    text = strip_ws(F.col(code))
    return F.when(text != "", F.regexp_replace(text, "^0+", ""))


def _only_zone(zones: DataFrame, key: Column, name: str) -> DataFrame:
    """The zone of each key that exactly one zone has."""
    keyed = zones.select(key.alias(name), "OBJECTID").dropna()
    return keyed.groupBy(name).agg(F.min("OBJECTID").alias(f"{name}_zone"), F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n")


def resolve_zones(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``OBJECTID`` and ``method`` to each incident: its zone, and the rule that found it.

    The first of three rules that gives exactly one zone decides: ``point`` (the zone contains
    the position), ``code`` (``codigo_barrio``, but for white space and leading zeros) and
    ``name`` (``nombre_barrio``, but for case, accents and white space). A position on a shared
    border and a name that two zones have decide nothing. Both columns are null where no rule
    decides; every incident keeps its one row.
    """
    located = regions_of_points(incidents, zone_index(zones), "OBJECTID", "longitud", "latitud", out="_at")
    codes = _only_zone(zones, plain_code("CODIGO"), "_code")
    names = _only_zone(zones, plain_name("NOMBRE_BAR"), "_name")
    # Names repeat in most incidents, so each spelling is looked up once.
    spellings = incidents.select(F.col("nombre_barrio").alias("_spelling")).where("_spelling is not null").distinct()
    spellings = materialize(spellings.withColumn("_name", plain_name("_spelling")).join(names, "_name").drop("_name"), "spellings")
    coded = located.withColumn("_code", plain_code("codigo_barrio")).join(codes, "_code", "left")
    named = coded.join(spellings, F.col("nombre_barrio") == F.col("_spelling"), "left")
    point = F.when(F.size("_at") == 1, F.col("_at")[0])
    method = F.when(point.isNotNull(), "point").when(F.col("_code_zone").isNotNull(), "code").when(F.col("_name_zone").isNotNull(), "name")
    return named.select(*incidents.columns, F.coalesce(point, "_code_zone", "_name_zone").alias("OBJECTID"), method.alias("method"))


def resolve_theft_zone(spark: SparkSession, root: str) -> DataFrame:
    """The zone of every incident by its position, else its reported code, else its reported name."""
    thefts = read_thefts(spark, root).select("fecha_hecho", "latitud", "longitud", "codigo_barrio", "nombre_barrio")
    resolved = resolve_zones(thefts, read_zones(spark, root))
    return resolved.withColumns({c: F.when(usable(c), F.col(c)) for c in ("latitud", "longitud")})


RESOLVE_THEFT_ZONE_SQL = (
    "WITH "
    + ZONE_EDGES_SQL
    + """,
t AS (SELECT row_number() OVER () AS rid, * FROM thefts),
pts AS (SELECT rid, longitud AS px, latitud AS py FROM t WHERE NOT isnan(longitud) AND NOT isnan(latitud)),"""
    + point_hits_sql("pts")
    + r""",
placed AS (SELECT rid, min(OBJECTID) AS id FROM hits GROUP BY rid HAVING count(*) = 1),
codes AS (
  SELECT regexp_replace(regexp_replace(CODIGO, '^\s+|\s+$', '', 'g'), '^0+', '') AS code, min(OBJECTID) AS id
  FROM zones WHERE regexp_matches(CODIGO, '\S') GROUP BY 1 HAVING count(*) = 1
),
names AS (
  SELECT trim(regexp_replace(lower(strip_accents(NOMBRE_BAR)), '\s+', ' ', 'g')) AS name, min(OBJECTID) AS id
  FROM zones WHERE regexp_matches(NOMBRE_BAR, '\S') GROUP BY 1 HAVING count(*) = 1
)
SELECT t.fecha_hecho, CASE WHEN NOT isnan(latitud) THEN latitud END AS latitud, CASE WHEN NOT isnan(longitud) THEN longitud END AS longitud,
       codigo_barrio, nombre_barrio, coalesce(placed.id, codes.id, names.id) AS OBJECTID,
       CASE WHEN placed.id IS NOT NULL THEN 'point' WHEN codes.id IS NOT NULL THEN 'code' WHEN names.id IS NOT NULL THEN 'name' END AS method
FROM t LEFT JOIN placed USING (rid)
LEFT JOIN codes ON regexp_matches(codigo_barrio, '\S') AND codes.code = regexp_replace(regexp_replace(codigo_barrio, '^\s+|\s+$', '', 'g'), '^0+', '')
LEFT JOIN names ON regexp_matches(nombre_barrio, '\S') AND names.name = trim(regexp_replace(lower(strip_accents(nombre_barrio)), '\s+', ' ', 'g'))
"""
)
