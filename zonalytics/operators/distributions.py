"""Distributions compared by cumulative counts that no single task has to sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.session import materialize


def running_counts(counts: DataFrame, keys: list[str], value: str, n: str = "n") -> DataFrame:
    """Adds ``below`` and ``upto``: counts of smaller values, and of those up to this one, by key.

    ``counts`` has one row for each key and distinct value. The rows are dealt to tasks by ranges
    of key and value; each range adds up on its own, and the sums of whole ranges, at most one
    a task, tell how much lies below it.
    """
    ranged = counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "value_ranges")
    totals = ranged.groupBy(*keys, "_range").agg(F.sum(n).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = totals.select(*keys, "_range", (F.sum("_total").over(earlier) - F.col("_total")).alias("_before"))
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.col("_before") + F.col("_within")
    summed = ranged.withColumn("_within", F.sum(n).over(inside)).join(totals, [*keys, "_range"])
    return summed.withColumns({"below": upto - F.col(n), "upto": upto}).drop("_range", "_before", "_within")


def distribution_distance(samples: DataFrame, baseline: DataFrame, keys: list[str], shared: str, value: str = "value", n: str = "n") -> DataFrame:
    """Greatest difference between the cumulative shares of each sample and its baseline.

    ``samples`` counts values by ``keys`` and ``shared``; ``baseline`` counts them by ``shared``
    alone, so that many samples meet one baseline without copies of it. Between two neighbouring
    values of a sample its share stands still, so the greatest difference lies at one of them or
    just below it. Returns keys, shared and ``distance``; samples without a baseline are left out.
    """
    sample = running_counts(samples, [*keys, shared], value, n)
    sizes = samples.groupBy(*keys, shared).agg(F.sum(n).alias("_size"))
    steps = baseline.select(shared, value, F.col(n).alias("_n")).unionByName(samples.select(shared, value, F.lit(0).cast("long").alias("_n")))
    steps = running_counts(steps.groupBy(shared, value).agg(F.sum("_n").alias("_n")), [shared], value, "_n")
    whole = baseline.groupBy(shared).agg(F.sum(n).alias("_whole"))
    steps = steps.join(whole, shared).select(shared, value, (F.col("below") / F.col("_whole")).alias("_below"), (F.col("upto") / F.col("_whole")).alias("_upto"))
    both = sample.join(sizes, [*keys, shared]).join(steps, [shared, value])
    apart = F.greatest(F.abs(F.col("below") / F.col("_size") - F.col("_below")), F.abs(F.col("upto") / F.col("_size") - F.col("_upto")))
    return both.groupBy(*keys, shared).agg(F.max(apart).alias("distance"))
