"""Which place counts can be trusted: whether a search of nearby places reached the zone's edge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import strip_ws, usable
from zonalytics.plans.places import parse_pages
from zonalytics.schema import PLACE_TYPES
from zonalytics.sources.tables import read_table

# The places service returns at most this many pages, with this many results each.
PAGES = 3
PAGE_SIZE = 20


def _distance2(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return (x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2)


def place_searches(pages: DataFrame) -> DataFrame:
    """One row per search (fetch run, zone and valid place type) with its ``answers``.

    These are the answered pages before the first one without an answer. Of several answers to a
    page the one with the greatest attempt counts. Each tells whether a further page was offered,
    the number of results, the query point and the squared distance of the farthest result.
    """
    placed = usable("lng") & usable("lat")
    spots = F.transform("parsed.results", lambda r: _distance2(r["geometry"]["location"]["lng"], r["geometry"]["location"]["lat"], F.col("lng"), F.col("lat")))
    answer = F.struct(
        "attempt",
        "fetch_id",
        F.col("parsed.next_page_token").isNotNull().alias("more"),
        F.coalesce(F.size("parsed.results"), F.lit(0)).alias("n"),
        "lng",
        "lat",
        F.when(placed, F.array_max(spots)).alias("reach"),
    )
    answered = parse_pages(pages).where(F.col("status").isin("OK", "ZERO_RESULTS"))
    answered = answered.withColumn("place_type", strip_ws(F.col("place_type"))).where(F.col("place_type").isin(PLACE_TYPES))
    best = [F.max(F.when(F.col("page") == k, answer)).alias(f"p{k}") for k in range(1, PAGES + 1)]
    searches = answered.groupBy("run_id", "zone_code", "place_type").agg(*best)
    counted = F.array(*[f"p{k}" for k in range(1, PAGES + 1)])
    for k in range(PAGES, 1, -1):
        counted = F.when(F.col(f"p{k}").isNull(), F.slice(counted, 1, k - 1)).otherwise(counted)
    return searches.where("p1 is not null").select("run_id", "zone_code", "place_type", counted.alias("answers"))


def coverage_of(pages: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone with a code and place type: its searches, and whether one of them covers the zone.

    A search covers its zone when its list of places ended by itself, or when it reached a place
    at least as far from the query point as the zone's farthest corner.
    """
    zones = zones.where("CODIGO is not null").select("OBJECTID", "CODIGO", F.array_distinct(F.flatten("geometry")).alias("corners"))
    searches = place_searches(pages).join(zones, F.col("zone_code") == F.col("CODIGO"))
    last = F.element_at("answers", -1)
    ended = F.when(F.size("answers") < PAGES, ~last["more"]).otherwise(last["n"] < PAGE_SIZE)

    def beyond(a: Column) -> Column:
        return a["reach"] >= F.array_max(F.transform("corners", lambda c: _distance2(c["x"], c["y"], a["lng"], a["lat"])))

    covers = F.coalesce(ended | F.exists("answers", beyond), F.lit(False))
    found = searches.groupBy("OBJECTID", "place_type").agg(F.count(F.lit(1)).alias("n"), F.max(covers).alias("any"))
    wanted = zones.select("OBJECTID", F.explode(F.array(*map(F.lit, PLACE_TYPES))).alias("place_type"))
    return wanted.join(found, ["OBJECTID", "place_type"], "left").select(
        "OBJECTID", "place_type", F.coalesce("n", F.lit(0)).cast("long").alias("n_searches"), F.coalesce("any", F.lit(False)).alias("covered")
    )


def place_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every zone and place type, whether a search saw all of the zone."""
    return coverage_of(read_table(spark, root, "place_pages"), read_table(spark, root, "zones"))
