"""Monthly hotspots: where incidents cluster beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators.spatial import locate_points
from zonalytics.plans.common import STUDY_FIRST_YEAR, STUDY_LAST_YEAR, read_zones, study_thefts, zone_index
from zonalytics.plans.graph import zone_edges
from zonalytics.session import materialize
from zonalytics.sources.tables import read_thefts


def getis_ord(values: DataFrame, neighbours: DataFrame, area: str, period: str, value: str = "n") -> DataFrame:
    """Adds ``gi``, the Getis-Ord Gi* score of each area in each period.

    ``values`` has a row for every area and period; ``neighbours`` has directed pairs ``src,
    dst`` without an area itself, which always counts as part of its own group. The score
    compares the group's sum with what it would be if all areas had the period's mean, in
    standard deviations. It is null where all areas have the same value or the group holds all.
    """
    x = F.col(value).cast("double")
    whole = values.groupBy(period).agg(F.count(F.lit(1)).alias("_areas"), F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_spread"), F.min(x).alias("_low"), F.max(x).alias("_high"))
    ids = values.select(F.col(area).alias("src")).distinct()
    groups = materialize(neighbours.select("src", "dst").unionByName(ids.select("src", F.col("src").alias("dst"))).distinct(), "groups")
    sizes = groups.groupBy("src").agg(F.count(F.lit(1)).alias("_size"))
    sums = groups.join(values.select(F.col(area).alias("dst"), period, x.alias("_x")), "dst").groupBy("src", period).agg(F.sum("_x").alias("_sum"))
    scored = values.join(sums.join(sizes, "src").withColumnRenamed("src", area), [area, period]).join(whole, period)
    n, w = F.col("_areas"), F.col("_size")
    chance = F.col("_spread") * F.sqrt((n * w - w * w) / (n - 1))
    gi = F.when((F.col("_low") < F.col("_high")) & (w < n), (F.col("_sum") - w * F.col("_mean")) / chance)
    return scored.select(*values.columns, gi.alias("gi"))


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Located incidents of each zone in each month of the study years, 0 when there are none."""
    zones = read_zones(spark, root)
    thefts = study_thefts(read_thefts(spark, root)).select("fecha_hecho", "latitud", "longitud")
    located = locate_points(thefts, zone_index(zones), "longitud", "latitud")
    counts = located.groupBy("OBJECTID", F.trunc("fecha_hecho", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    first, last = f"DATE'{STUDY_FIRST_YEAR}-01-01'", f"DATE'{STUDY_LAST_YEAR}-12-01'"
    months = zones.select("OBJECTID", F.explode(F.expr(f"sequence({first}, {last}, INTERVAL 1 MONTH)")).alias("month"))
    return months.join(counts, ["OBJECTID", "month"], "left").select("OBJECTID", "month", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def monthly_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Located incidents and hotspot score (Getis-Ord Gi*) of every zone and study month.

    A zone's group is the zone and its neighbours. Scores above 2 mark months in which incidents
    gathered there; doubling all incidents leaves them unchanged.
    """
    counts = materialize(monthly_counts(spark, root), "monthly_counts")
    return getis_ord(counts, zone_edges(read_zones(spark, root)), "OBJECTID", "month")
