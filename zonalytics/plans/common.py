"""Shared building blocks of the jobs: zone dimension, zone index, located incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import year_range, zone_key
from zonalytics.operators.spatial import DEFAULT_CELL, locate_points, region_index
from zonalytics.sources.tables import read_table, read_thefts

# Years of the study window and the city's strict longitude bounds.
STUDY_FIRST_YEAR = 2018
STUDY_LAST_YEAR = 2022
CITY_LON_MIN = -76.0
CITY_LON_MAX = -75.4


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone layer with its composite ``zone_key``."""
    return read_table(spark, root, "zones").withColumn("zone_key", zone_key())


def zone_index(zones: DataFrame, cell: float = DEFAULT_CELL, pad: float = 0.0) -> DataFrame:
    """Grid-cell index of the zones carrying OBJECTID, zone_key and COMUNA."""
    return region_index(zones, "OBJECTID", ["zone_key", "COMUNA"], cell=cell, pad=pad)


def study_thefts(thefts: DataFrame) -> DataFrame:
    """Incidents of the study years with a longitude strictly inside the city bounds.

    Both predicates are on raw columns, so they reach the Parquet scan as pushed filters.
    """
    return thefts.where(
        year_range("fecha_hecho", STUDY_FIRST_YEAR, STUDY_LAST_YEAR)
        & (F.col("longitud") > CITY_LON_MIN)
        & (F.col("longitud") < CITY_LON_MAX)
    )


def located_study_thefts(spark: SparkSession, root: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Study-window incidents matched to every keyed zone containing them.

    Columns: fecha_hecho, latitud, longitud, OBJECTID, zone_key, COMUNA. A border point
    gives one row per zone it touches; matches to zones without a key are dropped.
    """
    thefts = study_thefts(read_thefts(spark, root)).select("fecha_hecho", "latitud", "longitud")
    located = locate_points(thefts, zone_index(read_zones(spark, root), cell), "longitud", "latitud", cell)
    return located.where(F.col("zone_key").isNotNull())

