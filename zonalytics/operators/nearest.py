"""Exact k-nearest neighbours by great-circle distance without an all-pairs join.

Query points are matched to candidates in grid cells around them, in rounds of growing
radius. A (query, group) pair is settled in the first round whose circle already holds
``k`` candidates: every candidate outside that circle is farther than the k-th one
inside, so the top ``k`` are exact. Unsettled pairs move to the next, wider round; the
last round spans the whole sphere. Each round's cell size follows its radius, so a
query only ever touches a handful of cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.session import materialize

from zonalytics.schema import EARTH_RADIUS_M

# Search radii in metres, growing eightfold; the last spans half the globe.
DEFAULT_RADII = (1_000.0, 8_000.0, 64_000.0, 512_000.0, 4_096_000.0, math.pi * EARTH_RADIUS_M)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two (lat, lon) points in degrees."""
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def ranked_pairs(pairs: DataFrame, k: int, query_id: str, group: str, tie_cols: list[str]) -> DataFrame:
    """The ``k`` nearest pairs of each (query_id, group), ranked by distance_m and the tie columns.

    With no other window function beside the row number, Spark keeps only the first ``k``
    pairs of a group in each task before it shuffles them.
    """
    order = Window.partitionBy(query_id, group).orderBy("distance_m", *tie_cols)
    return pairs.select(query_id, group, *tie_cols, "distance_m", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


def k_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    group: str,
    query_id: str,
    tie_cols: list[str],
    radii: tuple[float, ...] = DEFAULT_RADII,
    radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """For each (query_id, group), the ``k`` nearest candidates of that group.

    ``queries``: query_id, group, qlat, qlon. ``candidates``: group, clat, clon and
    ``tie_cols`` (ties in distance are broken by them, ascending). Returns
    query_id, group, rank (1..k), the tie columns and distance_m. Pending query sets
    are stored between rounds to keep each round's plan short.
    """
    deg_per_m = 180.0 / (math.pi * radius_m)
    pending = materialize(queries.select(query_id, group, "qlat", "qlon"))
    candidates = materialize(candidates.select(group, "clat", "clon", *tie_cols))
    settled: list[DataFrame] = []
    for level, r in enumerate(radii):
        last = level == len(radii) - 1
        dlat = r * deg_per_m
        cell = 360.0 if last else max(dlat, 1e-6)
        # Longitude half-width of the circle's box at the query latitude (capped at a full turn).
        reach = F.abs(F.col("qlat")) + F.lit(dlat)
        dlon = F.when(reach >= 89.999, F.lit(360.0)).otherwise(
            F.least(F.lit(360.0), F.lit(dlat) / F.cos(F.radians(reach)))
        )
        if last:
            qcells = pending.withColumn("gx", F.lit(0)).withColumn("gy", F.lit(0))
            ccells = candidates.withColumn("gx", F.lit(0)).withColumn("gy", F.lit(0))
        else:
            qcells = pending.withColumn(
                "gx", F.explode(F.sequence(F.floor((F.col("qlon") - dlon) / cell), F.floor((F.col("qlon") + dlon) / cell)))
            ).withColumn(
                "gy",
                F.explode(F.sequence(F.floor((F.col("qlat") - dlat) / cell), F.floor((F.col("qlat") + dlat) / cell))),
            )
            ccells = candidates.withColumn("gx", F.floor(F.col("clon") / cell)).withColumn("gy", F.floor(F.col("clat") / cell))
        pairs = qcells.join(ccells, [group, "gx", "gy"]).withColumn(
            "distance_m", haversine_m(F.col("qlat"), F.col("qlon"), F.col("clat"), F.col("clon"), radius_m)
        )
        if not last:
            pairs = pairs.where(F.col("distance_m") <= r)
        ranked = materialize(ranked_pairs(pairs, k, query_id, group, tie_cols))
        if last:
            settled.append(ranked)
            break
        done = ranked.where(F.col("rank") == k).select(query_id, group)
        settled.append(ranked.join(done, [query_id, group], "left_semi"))
        pending = materialize(pending.join(done, [query_id, group], "left_anti"))
        if pending.isEmpty():
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.withColumn("rank", F.col("rank").cast("int"))
