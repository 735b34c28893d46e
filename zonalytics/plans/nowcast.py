"""Nowcast: recent incidents corrected for reports that are still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators.spatial import locate_points
from zonalytics.plans.common import read_zones, zone_index
from zonalytics.session import materialize
from zonalytics.sources.tables import read_thefts

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def month_number(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def report_delays(incidents: DataFrame) -> DataFrame:
    """Incidents by event month and months until they were recorded, as ``month, delay, n``.

    An incident without a valid record stamp, or with one from before the event's month, counts
    as recorded in that month.
    """
    stamp = F.when(F.col("fecha_ingestion").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.expr(f"try_to_date(fecha_ingestion, '{STAMP_FORMAT}')"))
    month = month_number(F.col("fecha_hecho"))
    delay = F.greatest(F.coalesce(month_number(stamp) - month, F.lit(0)), F.lit(0))
    return incidents.groupBy(month.alias("month"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))


def completion_factors(delays: DataFrame) -> DataFrame:
    """By how much each month's count will still grow, as ``month, factor`` (chain ladder).

    Step d of the growth is the ratio of incidents recorded within d months to those recorded
    within d - 1, over all months that are at least d months old. A month's factor is the product
    of the steps that it has yet to go through. Rows are months, so nothing here grows with the
    number of incidents.
    """
    delays = materialize(delays, "report_delays")
    last = delays.agg(F.max(F.col("month") + F.col("delay"))).first()[0] or 0
    # Months too young for a step have no part in it, nor have incidents recorded later.
    first_step, age = F.greatest("delay", F.lit(1)), last - F.col("month")
    parts = delays.select("delay", "n", F.explode(F.when(first_step <= age, F.sequence(first_step, age))).alias("step"))
    before = F.sum(F.when(F.col("delay") < F.col("step"), F.col("n")))
    growth = parts.groupBy("step").agg(F.coalesce(F.sum("n") / before, F.lit(1.0)).alias("growth"))
    open_steps = growth.select("growth", F.explode(F.sequence(last + 1 - F.col("step"), F.lit(last))).alias("month"))
    products = open_steps.groupBy("month").agg(F.product("growth").alias("factor"))
    return delays.select("month").distinct().join(products, "month", "left").select("month", F.coalesce("factor", F.lit(1.0)).alias("factor"))


def theft_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Located incidents of each zone and month, and how many there will be once all are reported.

    The correction is learnt from how late all earlier incidents were recorded.
    """
    thefts = read_thefts(spark, root)
    factors = completion_factors(report_delays(thefts))
    located = locate_points(thefts.select("fecha_hecho", "latitud", "longitud"), zone_index(read_zones(spark, root)), "longitud", "latitud")
    counts = located.groupBy("OBJECTID", F.trunc("fecha_hecho", "month").alias("first_day")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("month", month_number(F.col("first_day"))).join(factors, "month")
    return counts.select("OBJECTID", F.col("first_day").alias("month"), "n", "factor", (F.col("n") * F.col("factor")).alias("n_expected"))
