"""Surges: zones whose weekly incidents stay above what their past year leads one to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.operators.spatial import locate_points
from zonalytics.plans.common import read_zones, zone_index
from zonalytics.sources.tables import read_thefts

# Mondays of the first and last week.
FIRST_WEEK = "2018-01-01"
LAST_WEEK = "2022-12-26"
# Weeks that tell what to expect of the next one.
HISTORY_WEEKS = 52
# Deviations above the expected count that a week may have without raising the score.
SLACK = 0.5
# A zone's score beyond this is an alert.
ALERT_ABOVE = 4.0
_ROUNDING = 1e-9


def weekly_counts(spark: SparkSession, root: str, first: str = FIRST_WEEK, last: str = LAST_WEEK) -> DataFrame:
    """Located incidents of every zone in every week from Monday to Sunday, 0 when there are none."""
    zones = read_zones(spark, root)
    start, end = f"TIMESTAMP_NTZ'{first}'", f"TIMESTAMP_NTZ'{last}' + INTERVAL 7 DAYS"
    thefts = read_thefts(spark, root).select("fecha_hecho", "latitud", "longitud").where(f"fecha_hecho >= {start} AND fecha_hecho < {end}")
    located = locate_points(thefts, zone_index(zones), "longitud", "latitud")
    counts = located.groupBy("OBJECTID", F.trunc("fecha_hecho", "week").alias("week")).agg(F.count(F.lit(1)).alias("n"))
    weeks = zones.select("OBJECTID", F.explode(F.expr(f"sequence(DATE'{first}', DATE'{last}', INTERVAL 7 DAYS)")).alias("week"))
    return weeks.join(counts, ["OBJECTID", "week"], "left").select("OBJECTID", "week", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def cumulative_surges(
    counts: DataFrame, area: str, week: str, history: int = HISTORY_WEEKS, slack: float = SLACK, limit: float = ALERT_ABOVE
) -> DataFrame:
    """Adds ``expected``, ``score`` and ``alert`` to each week that has ``history`` weeks before it.

    ``counts`` has ``n`` for every area and week. Each week adds to the area's score by how many
    standard deviations (1 at least) it lies above the mean of the weeks before it, less
    ``slack``; the score never falls below 0. So a small excess that lasts raises an alert as
    surely as one large week. After an alert the score starts again from 0.
    """
    past = Window.partitionBy(area).orderBy(week).rowsBetween(-history, -1)
    total, squares = F.sum("n").over(past), F.sum(F.col("n") * F.col("n")).over(past)
    # Whole numbers up to the root, so that equal weeks have no deviation at all.
    deviation = F.sqrt(history * squares - total * total) / history
    judged = counts.select(area, week, "n", F.count("n").over(past).alias("_weeks"), (total / history).alias("expected"), deviation.alias("_spread"))
    judged = judged.where(F.col("_weeks") == history).withColumn("_excess", (F.col("n") - F.col("expected")) / F.greatest("_spread", F.lit(1.0)))

    def add_week(scores: Column, one: Column) -> Column:
        last = F.coalesce(F.get(scores, F.size(scores) - 1), F.lit(0.0))
        score = F.when(last > limit + _ROUNDING, 0.0).otherwise(last) + one["_excess"] - slack
        return F.concat(scores, F.array(F.when(score >= _ROUNDING, score).otherwise(0.0)))

    # One array per area, as long as the calendar.
    series = judged.groupBy(area).agg(F.array_sort(F.collect_list(F.struct(week, "n", "expected", "_excess"))).alias("w"))
    scored = series.withColumn("score", F.aggregate("w", F.array().cast("array<double>"), add_week))
    rows = scored.select(area, F.explode(F.arrays_zip("w", "score")).alias("r"))
    return rows.select(area, f"r.w.{week}", "r.w.n", "r.w.expected", "r.score", (F.col("r.score") > limit + _ROUNDING).alias("alert"))


def zone_surges(spark: SparkSession, root: str) -> DataFrame:
    """Every zone's surge score in every week of 2019 to 2022, and whether it is an alert.

    The score adds up how far the zone's weekly incidents lie above the mean of the 52 weeks before.
    """
    return cumulative_surges(weekly_counts(spark, root), "OBJECTID", "week")
