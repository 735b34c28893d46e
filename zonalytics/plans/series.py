"""Series: incidents of one method that follow each other closely in place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import usable
from zonalytics.operators.components import connected_components
from zonalytics.plans.patterns import known_text
from zonalytics.schema import METRES_PER_DEGREE
from zonalytics.session import fresh_output, materialize
from zonalytics.sources.tables import read_thefts, write_parquet

NEAR_METRES = 200.0
NEAR_DAYS = 14
METHOD = ["modalidad", "arma_medio"]
# Cells on each side of the blocks in which cells meet.
BLOCK = 8


def known_events(incidents: DataFrame) -> DataFrame:
    """Distinct events with a known method, weapon and position: at, x, y, day and the texts."""
    placed = incidents.where(usable("latitud") & usable("longitud"))
    events = placed.groupBy(F.col("fecha_hecho").alias("at"), F.col("longitud").alias("x"), F.col("latitud").alias("y"), *METHOD).agg(F.lit(1))
    events = events.select("at", "x", "y", *[known_text(c).alias(c) for c in METHOD]).dropna(subset=METHOD).distinct()
    return events.withColumn("day", F.unix_date(F.to_date("at")))


def _near(p: Column, q: Column, metres: float, days: int) -> Column:
    dx, dy = p["x"] - q["x"], p["y"] - q["y"]
    return (F.sqrt(dx * dx + dy * dy) * METRES_PER_DEGREE <= metres) & (F.abs(p["day"] - q["day"]) <= days)


def _gap(p: Column, q: Column, axis: str) -> Column:
    """Least distance on one axis between two cells' events, from their outermost ones."""
    low, high = (lambda ends, f=f: f(F.transform(ends, lambda e: e[axis])) for f in (F.array_min, F.array_max))
    return F.greatest(low(q) - high(p), low(p) - high(q), F.lit(0))


def cell_pairs(cells: DataFrame, metres: float, days: int) -> DataFrame:
    """Pairs of cells ``a, b`` whose events may be linked, and whether their outermost ones are.

    Cells meet in square blocks: each is sent to the few blocks within its reach, not to every
    cell around it. Pairs that are too far apart for any link are left out.
    """
    block = [F.floor(F.col(c) / BLOCK) for c in ("bx", "by")]
    filed = cells.select(*METHOD, "t", block[0].alias("kx"), block[1].alias("ky"), F.struct("cell", "t", "bx", "by", "ends").alias("q"))
    reach = [F.explode(F.sequence(F.floor((F.col(c) - 2) / BLOCK), F.floor((F.col(c) + 2) / BLOCK))) for c in ("bx", "by")]
    asking = cells.select(*METHOD, F.explode(F.array("t", F.col("t") + 1)).alias("t"), "bx", "by", F.struct("cell", "t", "bx", "by", "ends").alias("p"))
    asking = asking.withColumn("kx", reach[0]).withColumn("ky", reach[1]).drop("bx", "by")
    p, q = F.col("p"), F.col("q")
    # Links have no direction, so that of two cells only the first asks.
    ahead = F.struct(p["t"], p["bx"], p["by"]) < F.struct(q["t"], q["bx"], q["by"])
    around = (F.abs(p["bx"] - q["bx"]) <= 2) & (F.abs(p["by"] - q["by"]) <= 2)
    # Spark takes the many blocks asked for to be as small as the table they come from, and would broadcast them.
    met = asking.hint("merge").join(filed, [*METHOD, "t", "kx", "ky"]).where(ahead & around)
    dx, dy = (_gap(p["ends"], q["ends"], axis) for axis in ("x", "y"))
    met = met.where((F.sqrt(dx * dx + dy * dy) * METRES_PER_DEGREE <= metres) & (_gap(p["ends"], q["ends"], "day") <= days))
    linked = F.exists(p["ends"], lambda e: F.exists(q["ends"], lambda f: _near(e, f, metres, days)))
    return met.select(p["cell"].alias("a"), q["cell"].alias("b"), linked.alias("linked"))


def with_series(events: DataFrame, metres: float = NEAR_METRES, days: int = NEAR_DAYS) -> DataFrame:
    """The events that belong to a series, with its number ``series``.

    Two events of one method and weapon are linked when they are at most ``metres`` and ``days``
    apart; linked events share a series. Events are filed in cells so small that all events of a
    cell are linked, and only cells are linked with each other: first by their outermost events,
    which settles busy places, then by all events of those cell pairs that are still in different
    series. So no work grows with the pairs within a cell.
    """
    side = metres / METRES_PER_DEGREE / 2**0.5 * (1 - 1e-9)
    cell = {"t": F.floor(F.col("day") / (days + 1)), "bx": F.floor(F.col("x") / side), "by": F.floor(F.col("y") / side)}
    place = [*METHOD, *cell]
    events = materialize(events.withColumns(cell), "events")
    orders = [("x", "y", "day"), ("y", "x", "day"), ("day", "x", "y")]
    outer = [end(F.struct(*o)) for o in orders for end in (F.min, F.max)]
    cells = events.groupBy(*place).agg(F.count(F.lit(1)).alias("n"), *[c.alias(f"o{i}") for i, c in enumerate(outer)])
    ends = F.array_distinct(F.array(*[F.struct(*[F.col(f"o{i}")[c].alias(c) for c in ("x", "y", "day")]) for i in range(len(outer))]))
    cells = materialize(cells.select(F.monotonically_increasing_id().alias("cell"), *place, "n", ends.alias("ends")), "cells")

    pairs = materialize(cell_pairs(cells, metres, days), "cell_pairs")
    first = materialize(connected_components(pairs.where("linked")), "first_series")

    def in_series(rows: DataFrame, name: str, series: DataFrame, out: str) -> DataFrame:
        """Adds the series of the cell or series in column ``name``; it is its own without links."""
        known = series.select(F.col("node").alias(name), F.col("component").alias(out))
        return rows.join(known, name, "left").withColumn(out, F.coalesce(out, name))

    unsure = in_series(in_series(pairs.where("not linked"), "a", first, "one"), "b", first, "other").where("one <> other")
    filed = events.join(cells.select("cell", *place), place).select("cell", F.struct("x", "y", "day").alias("e")).distinct()
    left = unsure.join(filed.select(F.col("cell").alias("a"), F.col("e").alias("p")), "a")
    close = left.join(filed.select(F.col("cell").alias("b"), F.col("e").alias("q")), "b").where(_near(F.col("p"), F.col("q"), metres, days))
    second = connected_components(close.select(F.col("one").alias("a"), F.col("other").alias("b")).distinct())

    numbered = in_series(in_series(cells.select("cell", "n", *place), "cell", first, "part"), "part", second, "series")
    real = numbered.groupBy("series").agg(F.sum("n").alias("n")).where("n > 1").select("series")
    return events.join(numbered.join(real, "series").select("series", *place), place).drop(*cell)


def theft_series(spark: SparkSession, root: str) -> DataFrame:
    """Series of incidents with one method and weapon, each within 200 metres and 14 days of another.

    The events of all series are written with the number of their series into a new folder.
    """
    path = f"{fresh_output(spark, 'theft_series')}/events"
    write_parquet(with_series(known_events(read_thefts(spark, root))), path)
    bounds = [f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("x", "y")]
    series = spark.read.parquet(path).groupBy("series", *METHOD)
    series = series.agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("n_events"), *bounds)
    return series.drop("series")
