"""Spatial joins of fact points against polygon layers.

Spark has no spatial index, and a bare geometric predicate plans as a nested-loop join.
Instead each polygon layer is turned into a *grid-cell index*: one row per (cell,
polygon) whose cell can hold a point of the polygon's region. Cells that no edge
passes through are wholly inside (flagged) or wholly outside (dropped); only boundary
cells keep the edges needed for the exact test, restricted to the cell's row band and to
edges reaching its right side (which is all a +x ray needs). Points get their one cell
with ``floor`` and meet the index in an ordinary equi-join, so no point is duplicated
and the exact test runs only where a boundary is near.

The index is built from the polygon layer (a dimension), checkpointed, and is
broadcast only after its measured size is under a bound; beyond it the join is a
shuffle join on the cell key that adaptive execution can split when a cell is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.columns import usable
from zonalytics.session import materialize
from zonalytics.functions.geometry import (
    crossings_sql,
    in_region_sql,
    near_edges_sql,
    polygon_edges_sql,
)

# Default grid cell, degrees: well under a typical zone width.
DEFAULT_CELL = 0.005
# Broadcast the index only when its estimated size is below this many bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_EDGE_BYTES = 40
_ROW_BYTES = 96


def region_index(
    regions: DataFrame,
    id_col: str,
    attrs: list[str] | None = None,
    geom: str = "geometry",
    cell: float = DEFAULT_CELL,
    pad: float = 0.0,
) -> DataFrame:
    """Grid-cell index of a polygon layer.

    Output columns: ``bx, by`` (cell), ``id_col``, ``attrs``, ``inside`` (the whole cell
    lies in the region, or within ``pad`` of it) and ``edges`` (null when ``inside``).
    ``pad`` widens each region by a distance (in coordinate units) for buffer joins.
    """
    attrs = [a for a in (attrs or []) if a != id_col]
    c = float(cell)
    p = float(pad)
    edges = regions.select(F.col(id_col), F.explode(F.expr(polygon_edges_sql(geom))).alias("e")).select(
        id_col,
        "e",
        F.floor((F.least("e.x1", "e.x2") - p) / c).alias("cx0"),
        F.floor((F.greatest("e.x1", "e.x2") + p) / c).alias("cx1"),
        F.floor((F.least("e.y1", "e.y2") - p) / c).alias("cy0"),
        F.floor((F.greatest("e.y1", "e.y2") + p) / c).alias("cy1"),
    )
    banded = edges.withColumn("by", F.explode(F.sequence("cy0", "cy1")))
    boxes = edges.groupBy(id_col).agg(
        F.min("cx0").alias("bx0"), F.max("cx1").alias("bx1"), F.min("cy0").alias("by0"), F.max("cy1").alias("by1")
    )
    cells = boxes.select(
        id_col, F.explode(F.sequence("bx0", "bx1")).alias("bx"), "by0", "by1"
    ).select(id_col, "bx", F.explode(F.sequence("by0", "by1")).alias("by"))
    grouped = (
        cells.join(banded, [id_col, "by"])
        .where(F.col("cx1") >= F.col("bx"))
        .groupBy(id_col, "bx", "by")
        .agg(
            F.collect_list("e").alias("edges"),
            F.max((F.col("cx0") <= F.col("bx")) & (F.col("bx") <= F.col("cx1"))).alias("boundary"),
        )
    )
    # A cell crossed by no edge is uniform: test its centre once.
    centre_x = f"((bx + 0.5D) * {c!r})"
    centre_y = f"((by + 0.5D) * {c!r})"
    classified = grouped.withColumn(
        "inside", ~F.col("boundary") & F.expr(f"{crossings_sql(centre_x, centre_y, 'edges')} % 2 = 1")
    ).where(F.col("boundary") | F.col("inside"))
    index = classified.select(
        "bx", "by", id_col, "inside", F.when(~F.col("inside"), F.col("edges")).alias("edges")
    )
    if attrs:
        index = index.join(regions.select(id_col, *attrs), id_col)
    return index


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """Checkpoints ``df`` and broadcasts it when its row count times ``row_bytes`` is under ``limit``."""
    df = materialize(df)
    if df.count() * row_bytes <= limit:
        return F.broadcast(df), True
    return df, False


def _maybe_broadcast(index: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """Checkpoints the index and broadcasts it when its measured size is under ``limit``."""
    index = materialize(index)
    stats = index.agg(F.count("*").alias("n"), F.sum(F.coalesce(F.size("edges"), F.lit(0))).alias("e")).first()
    n_rows = stats["n"] or 0
    n_edges = max(stats["e"] or 0, 0)
    estimate = n_rows * _ROW_BYTES + n_edges * _EDGE_BYTES
    if estimate <= limit:
        return F.broadcast(index), True
    return index, False


def locate_points(
    points: DataFrame,
    index: DataFrame,
    x: str,
    y: str,
    cell: float = DEFAULT_CELL,
    pad: float = 0.0,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join of points with every indexed region containing them (border included).

    A point on a border shared by several regions matches each of them. Points with a
    null or NaN coordinate match nothing. With ``pad`` > 0 (the index must be built with
    the same pad) a point also matches regions whose boundary lies within ``pad``.
    The output keeps every point column plus the index's id and attribute columns.
    """
    c = float(cell)
    idx, _ = _maybe_broadcast(index, broadcast_limit)
    pts = points.where(usable(x) & usable(y)).withColumns(
        {"_bx": F.floor(F.col(x) / c), "_by": F.floor(F.col(y) / c)}
    )
    joined = pts.join(idx, (pts["_bx"] == idx["bx"]) & (pts["_by"] == idx["by"]))
    test = in_region_sql(f"`{x}`", f"`{y}`", "edges")
    if pad > 0:
        test = f"({test} OR {near_edges_sql(f'`{x}`', f'`{y}`', 'edges', pad)})"
    return joined.where(F.col("inside") | F.expr(test)).drop("_bx", "_by", "bx", "by", "inside", "edges")


def group_index(index: DataFrame, group_col: str) -> DataFrame:
    """Merges a region index into groups of regions (e.g. districts of zones).

    One row per (cell, group) holding its member regions, so a point inside several
    regions of one group matches the group once, without deduplicating afterwards.
    """
    return index.groupBy("bx", "by", group_col).agg(
        F.collect_list(F.struct("inside", "edges")).alias("members")
    ).select(
        "bx",
        "by",
        group_col,
        F.exists("members", lambda m: m["inside"]).alias("inside"),
        F.col("members"),
    )


def locate_points_in_groups(
    points: DataFrame,
    grouped: DataFrame,
    group_col: str,
    x: str,
    y: str,
    cell: float = DEFAULT_CELL,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join of points with every group having at least one member region containing them."""
    c = float(cell)
    idx = materialize(grouped)
    stats = idx.agg(
        F.count("*").alias("n"),
        F.sum(F.aggregate("members", F.lit(0), lambda acc, m: acc + F.coalesce(F.size(m["edges"]), F.lit(0)))).alias("e"),
    ).first()
    if (stats["n"] or 0) * _ROW_BYTES + max(stats["e"] or 0, 0) * _EDGE_BYTES <= broadcast_limit:
        idx = F.broadcast(idx)
    pts = points.where(usable(x) & usable(y)).withColumns(
        {"_bx": F.floor(F.col(x) / c), "_by": F.floor(F.col(y) / c)}
    )
    joined = pts.join(idx, (pts["_bx"] == idx["bx"]) & (pts["_by"] == idx["by"]))
    member_test = in_region_sql(f"`{x}`", f"`{y}`", "mb.edges")
    test = f"exists(members, mb -> mb.inside OR {member_test})"
    return joined.where(F.col("inside") | F.expr(test)).drop("_bx", "_by", "bx", "by", "inside", "members")


def regions_of_points(
    points: DataFrame, index: DataFrame, id_col: str, x: str, y: str, cell: float = DEFAULT_CELL, out: str = "regions"
) -> DataFrame:
    """All points, each with the array ``out`` of the regions that contain it (border included).

    The regions of a cell travel together, so every point keeps its one row, and points without
    a position or region get an empty array.
    """
    c = float(cell)
    members = materialize(index.groupBy("bx", "by").agg(F.collect_list(F.struct(F.col(id_col).alias("id"), "inside", "edges")).alias("members")))
    size = members.agg(F.sum(F.aggregate("members", F.lit(_ROW_BYTES), lambda n, m: n + _ROW_BYTES + _EDGE_BYTES * F.coalesce(F.size(m["edges"]), F.lit(0))))).first()[0]
    members = F.broadcast(members) if (size or 0) <= BROADCAST_LIMIT_BYTES else members
    # Cells that no region has keep points without a position from gathering in one task.
    nowhere = -F.pmod(F.xxhash64(*points.columns), F.lit(2**40)) - 2**40
    placed = points.withColumns({"bx": F.when(usable(x) & usable(y), F.floor(F.col(x) / c)).otherwise(nowhere), "by": F.when(usable(y), F.floor(F.col(y) / c)).otherwise(0)})
    test = f"mb.inside OR {in_region_sql(f'`{x}`', f'`{y}`', 'mb.edges')}"
    found = F.expr(f"transform(filter(members, mb -> {test}), mb -> mb.id)")
    joined = placed.join(members, ["bx", "by"], "left").withColumn(out, F.coalesce(found, F.array().cast(f"array<{index.schema[id_col].dataType.simpleString()}>")))
    return joined.drop("bx", "by", "members")
