"""Distance join: how many points lie within a radius of each path, with both tables growing.

Points and paths meet in square tiles a few radii wide. Within a tile the points are sorted along
a curve and boxed in blocks of growing size: a block that lies wholly within the radius of a path
adds its number of points at once, and only the smallest blocks at the rim compare points. So a
path's work grows with the points along its rim, not with those around it. Equal points are
counted first, and what meets in busy tiles is dealt to several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.columns import usable
from zonalytics.functions.geometry import segment_dist2_sql
from zonalytics.session import materialize

# Distinct points, and paths, of one tile that a task holds.
ROWS_PER_TASK = 200_000
# Radii in the side of a tile.
TILE = 4
# Rounding that a distance to a path is allowed, so that a tile or block is never misjudged.
SLACK = 1e-9
# Points in the smallest block, and blocks in the next larger one.
LEAF, FAN = 8, 4
# Distances worked out at a time.
AT_ONCE = 1 << 20


def path_tiles(paths: DataFrame, radius: float) -> DataFrame:
    """The tiles within ``radius`` of each path ``(id, path)``: id, bx, by and the segments that come near the tile."""
    tile = radius * TILE
    last = F.size("path") - 1
    ends = F.transform(
        F.sequence(F.lit(0), F.greatest(last - 1, F.lit(0))),
        lambda i: F.struct(
            F.col("path")[i]["x"].alias("x1"),
            F.col("path")[i]["y"].alias("y1"),
            F.col("path")[F.least(i + 1, last)]["x"].alias("x2"),
            F.col("path")[F.least(i + 1, last)]["y"].alias("y2"),
        ),
    )
    segments = paths.select("id", F.explode(F.array_distinct(ends)).alias("s"))
    # A long segment is covered piece by piece, so that slanted ones don't fill their whole box.
    pieces = F.greatest(F.ceil(F.greatest(F.abs(F.col("s.x2") - F.col("s.x1")), F.abs(F.col("s.y2") - F.col("s.y1"))) / tile), F.lit(1))
    parts = segments.select("id", "s", pieces.alias("pieces")).select("*", F.explode(F.sequence(F.lit(1).cast("long"), "pieces")).alias("k"))

    def span(one: str, other: str) -> Column:
        """Tiles on one axis near piece ``k``."""
        step = (F.col(other) - F.col(one)) / F.col("pieces")
        start, end = F.col(one) + step * (F.col("k") - 1), F.col(one) + step * F.col("k")
        reach = radius * (1 + SLACK)
        return F.sequence(F.floor((F.least(start, end) - reach) / tile), F.floor((F.greatest(start, end) + reach) / tile))

    tiles = parts.select("id", "s", F.explode(span("s.x1", "s.x2")).alias("bx"), "pieces", "k")
    tiles = tiles.select("id", "s", "bx", F.explode(span("s.y1", "s.y2")).alias("by")).distinct()
    centre = segment_dist2_sql(f"((bx + 0.5D) * {tile!r})", f"((by + 0.5D) * {tile!r})", "s")
    near = tiles.where(F.sqrt(F.expr(centre)) <= (radius + tile * 0.5**0.5) * (1 + SLACK))
    return near.groupBy("id", "bx", "by").agg(F.collect_list("s").alias("segments"))


class Segments:
    """The segments of several paths; those of path ``i`` are ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, first: np.ndarray, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray):
        self.first, self.count, self.x, self.y = first, np.diff(first), x1, y1
        self.dx, self.dy = x2 - x1, y2 - y1
        self.length2 = self.dx * self.dx + self.dy * self.dy

    def distance2(self, path: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
        """Squared distance of each point to its path."""
        count = self.count[path]
        start = np.cumsum(count) - count
        s = self.first[path]
        several = len(path) > 0 and count.max() > 1
        if several:
            s = np.repeat(s - start, count) + np.arange(count.sum())
            px, py = np.repeat(px, count), np.repeat(py, count)
        x, y, dx, dy, length2 = self.x[s], self.y[s], self.dx[s], self.dy[s], self.length2[s]
        along = (px - x) * dx + (py - y) * dy
        t = np.clip(np.divide(along, length2, out=np.zeros_like(along), where=length2 > 0), 0, 1)
        found = (x + t * dx - px) ** 2 + (y + t * dy - py) ** 2
        return np.minimum.reduceat(found, start) if several else found


class PointBlocks:
    """Points with their numbers, in nested blocks that know their box and sum."""

    def __init__(self, x: np.ndarray, y: np.ndarray, n: np.ndarray):
        code = np.zeros(len(x), np.int64)
        for k, v in enumerate((x, y)):
            width = np.ptp(v)
            cell = ((v - v.min()) * (65535 / width)).astype(np.int64) if width > 0 else np.zeros(len(v), np.int64)
            for bit in range(16):
                code |= (cell >> bit & 1) << (2 * bit + k)
        order = np.argsort(code, kind="stable")
        self.x, self.y, self.n = x[order], y[order], n[order]
        # From the smallest blocks to the largest: the middle and half the diagonal of each box, and its sum.
        self.levels = []
        low_x = high_x = self.x
        low_y = high_y = self.y
        held, fan = self.n, LEAF
        while True:
            at = np.arange(0, len(held), fan)
            low_x, low_y = np.minimum.reduceat(low_x, at), np.minimum.reduceat(low_y, at)
            high_x, high_y = np.maximum.reduceat(high_x, at), np.maximum.reduceat(high_y, at)
            held, fan = np.add.reduceat(held, at), FAN
            self.levels.append(((low_x + high_x) / 2, (low_y + high_y) / 2, np.hypot(high_x - low_x, high_y - low_y) / 2, held))
            if len(held) == 1:
                break

    def near(self, segments: Segments, radius: float) -> np.ndarray:
        """For each path, the number of points at a distance of at most ``radius``."""
        total = np.zeros(len(segments.count), np.int64)
        paths = np.arange(len(total))
        # Depth first, so that few pairs of a path and a block wait at a time.
        waiting = [(len(self.levels) - 1, paths, np.zeros(len(paths), np.int64))]
        while waiting:
            level, path, block = waiting.pop()
            ends = np.cumsum(segments.count[path] * (LEAF if level < 0 else 1))
            if len(path) > 1 and ends[-1] > AT_ONCE:
                half = len(path) // 2
                waiting += [(level, path[half:], block[half:]), (level, path[:half], block[:half])]
                continue
            if level < 0:
                close = segments.distance2(path, self.x[block], self.y[block]) <= radius * radius
                np.add.at(total, path[close], self.n[block[close]])
                continue
            x, y, reach, held = self.levels[level]
            distance, reach = np.sqrt(segments.distance2(path, x[block], y[block])), reach[block]
            whole = distance + reach <= radius * (1 - SLACK)
            np.add.at(total, path[whole], held[block[whole]])
            rim = ~whole & (distance - reach <= radius * (1 + SLACK))
            fan, size = (FAN, len(self.levels[level - 1][0])) if level else (LEAF, len(self.x))
            inner = (block[rim][:, None] * fan + np.arange(fan)).ravel()
            path = np.repeat(path[rim], fan)
            if len(path):
                waiting.append((level - 1, path[inner < size], inner[inner < size]))
        return total


def count_near_paths(points: DataFrame, paths: DataFrame, radius: float, x: str = "x", y: str = "y", busy: int = ROWS_PER_TASK) -> DataFrame:
    """Per path ``(id, path)``, the points at a distance of at most ``radius``, as ``id, n``.

    A path is an array of ``(x, y)``; with one vertex it is a point. Repeated points count each
    time. Points without a position and empty paths match nothing; paths without points near
    them are left out.
    """
    tile = radius * TILE
    places = points.where(usable(x) & usable(y)).groupBy(F.col(x).alias("px"), F.col(y).alias("py")).agg(F.count(F.lit(1)).alias("n"))
    places = materialize(places.withColumns({"bx": F.floor(F.col("px") / tile), "by": F.floor(F.col("py") / tile)}), "places")
    near = materialize(path_tiles(paths, radius), "path_tiles")

    # The points of a busy tile are dealt to parts and its paths to shares; each part meets each share.
    parts = places.groupBy("bx", "by").agg(F.ceil(F.count(F.lit(1)) / busy).cast("int").alias("parts"))
    shares = near.groupBy("bx", "by").agg(F.ceil(F.count(F.lit(1)) / busy).cast("int").alias("shares"))
    deals = materialize(parts.join(shares, ["bx", "by"]), "busy_tiles")

    def dealt(rows: DataFrame, to: str, by: list[str], met: str) -> DataFrame:
        rows = rows.join(deals, ["bx", "by"]).withColumn(f"{to}_k", F.pmod(F.xxhash64(*by), F.col(to)).cast("int"))
        return rows.withColumn(f"{met}_k", F.explode(F.sequence(F.lit(0), F.col(met) - 1))).drop("parts", "shares")

    key = ["bx", "by", "parts_k", "shares_k"]

    def count(held: pa.Table, met: pa.Table) -> pa.Table:
        if not held.num_rows or not met.num_rows:
            return met.select(["id"]).slice(0, 0).append_column("n", pa.array([], pa.int64()))
        lists = met.column("segments").combine_chunks()
        flat = lists.flatten()
        first = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        segments = Segments(first, *[flat.field(k).to_numpy(zero_copy_only=False) for k in ("x1", "y1", "x2", "y2")])
        n = PointBlocks(*[held.column(k).to_numpy() for k in ("px", "py", "n")]).near(segments, radius)
        return pa.table({"id": met.column("id").combine_chunks(), "n": n}).filter(pa.array(n > 0))

    kind = near.schema["id"].dataType.simpleString()
    left, right = dealt(places, "parts", ["px", "py"], "shares"), dealt(near, "shares", ["id"], "parts")
    counts = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(count, f"id {kind}, n long")
    return counts.groupBy("id").agg(F.sum("n").alias("n"))
