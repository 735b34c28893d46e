"""Geometry as Spark SQL column expressions.

A point is two doubles; a polygon is ``array<array<struct<x, y>>>`` (rings, in any
orientation); a path is ``array<struct<x, y>>``. The builders below return SQL text
for ``F.expr`` so everything stays inside Spark's own expression evaluation (higher-order
functions over small arrays), with no Python on executors.

Regions follow the even-odd rule with the boundary included: a point is in a region
when it lies on one of its edges or a ray from it crosses the edges an odd number of
times. Ring orientation therefore never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def closed_rings_sql(rings: str) -> str:
    """Rings with the first vertex repeated at the end when missing; empty rings dropped."""
    return (
        f"filter(transform(filter({rings}, r -> size(r) > 0), "
        f"r -> IF(r[size(r) - 1] = r[0], r, concat(r, array(r[0])))), r -> size(r) >= 2)"
    )


def ring_edges_sql(ring: str) -> str:
    """Edges ``struct<x1, y1, x2, y2>`` of one closed ring with at least two vertices."""
    return (
        f"transform(sequence(0, size({ring}) - 2), i -> named_struct("
        f"'x1', {ring}[i].x, 'y1', {ring}[i].y, 'x2', {ring}[i + 1].x, 'y2', {ring}[i + 1].y))"
    )


def polygon_edges_sql(rings: str) -> str:
    """All edges of all rings of a polygon column, as one flat array."""
    return f"flatten(transform({closed_rings_sql(rings)}, rg -> {ring_edges_sql('rg')}))"


def polygon_edges(rings: str) -> Column:
    return F.expr(polygon_edges_sql(rings))


def on_edges_sql(px: str, py: str, edges: str) -> str:
    """True when the point lies exactly on one of the edges (cross product zero, inside the box)."""
    return (
        f"exists({edges}, eg -> (eg.x2 - eg.x1) * ({py} - eg.y1) = (eg.y2 - eg.y1) * ({px} - eg.x1) "
        f"AND {px} BETWEEN least(eg.x1, eg.x2) AND greatest(eg.x1, eg.x2) "
        f"AND {py} BETWEEN least(eg.y1, eg.y2) AND greatest(eg.y1, eg.y2))"
    )


def crossings_sql(px: str, py: str, edges: str) -> str:
    """Number of edges crossed by the ray from the point towards +x (half-open in y)."""
    return (
        f"aggregate({edges}, 0, (acc, eg) -> acc + IF((eg.y1 > {py}) != (eg.y2 > {py}) "
        f"AND {px} < eg.x1 + ({py} - eg.y1) * (eg.x2 - eg.x1) / (eg.y2 - eg.y1), 1, 0))"
    )


def in_region_sql(px: str, py: str, edges: str) -> str:
    """Even-odd containment with the boundary included."""
    return f"(({on_edges_sql(px, py, edges)}) OR ({crossings_sql(px, py, edges)}) % 2 = 1)"


def segment_dist2_sql(px: str, py: str, seg: str) -> str:
    """Squared distance from a point to a closed segment ``seg`` (x1, y1, x2, y2)."""
    dx = f"({seg}.x2 - {seg}.x1)"
    dy = f"({seg}.y2 - {seg}.y1)"
    length2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (
        f"IF({length2} = 0, 0D, greatest(0D, least(1D, "
        f"(({px} - {seg}.x1) * {dx} + ({py} - {seg}.y1) * {dy}) / {length2})))"
    )
    return (
        f"(pow({seg}.x1 + {t} * {dx} - {px}, 2) + pow({seg}.y1 + {t} * {dy} - {py}, 2))"
    )


def near_edges_sql(px: str, py: str, edges: str, radius: float) -> str:
    """True when some edge lies within ``radius`` (inclusive) of the point."""
    return f"exists({edges}, sg -> {segment_dist2_sql(px, py, 'sg')} <= {float(radius)!r} * {float(radius)!r})"


def orient_sql(ax: str, ay: str, bx: str, by: str, cx: str, cy: str) -> str:
    """Sign of the turn a -> b -> c: 1 left, -1 right, 0 collinear."""
    return f"signum(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def on_segment_sql(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    """For a point collinear with segment ab: true when it lies within the segment's box."""
    return (
        f"({px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
        f"AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))"
    )


def segments_intersect_sql(a: str, b: str) -> str:
    """Closed segments ``a`` and ``b`` (structs x1, y1, x2, y2) share at least one point."""
    o1 = orient_sql(f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2", f"{b}.x1", f"{b}.y1")
    o2 = orient_sql(f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2", f"{b}.x2", f"{b}.y2")
    o3 = orient_sql(f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2", f"{a}.x1", f"{a}.y1")
    o4 = orient_sql(f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2", f"{a}.x2", f"{a}.y2")
    return (
        f"(({o1}) * ({o2}) < 0 AND ({o3}) * ({o4}) < 0) "
        f"OR (({o1}) = 0 AND {on_segment_sql(f'{a}.x1', f'{a}.y1', f'{a}.x2', f'{a}.y2', f'{b}.x1', f'{b}.y1')}) "
        f"OR (({o2}) = 0 AND {on_segment_sql(f'{a}.x1', f'{a}.y1', f'{a}.x2', f'{a}.y2', f'{b}.x2', f'{b}.y2')}) "
        f"OR (({o3}) = 0 AND {on_segment_sql(f'{b}.x1', f'{b}.y1', f'{b}.x2', f'{b}.y2', f'{a}.x1', f'{a}.y1')}) "
        f"OR (({o4}) = 0 AND {on_segment_sql(f'{b}.x1', f'{b}.y1', f'{b}.x2', f'{b}.y2', f'{a}.x2', f'{a}.y2')})"
    )


def segments_dist2_sql(a: str, b: str) -> str:
    """Squared distance between closed segments ``a`` and ``b``: 0 when they meet."""
    ends = [
        segment_dist2_sql(f"{b}.x1", f"{b}.y1", a),
        segment_dist2_sql(f"{b}.x2", f"{b}.y2", a),
        segment_dist2_sql(f"{a}.x1", f"{a}.y1", b),
        segment_dist2_sql(f"{a}.x2", f"{a}.y2", b),
    ]
    return f"IF({segments_intersect_sql(a, b)}, 0D, least({', '.join(ends)}))"


def _ring_terms_sql(ring: str, x0: str, y0: str) -> tuple[str, str, str]:
    """Shoelace sums of one closed ring, translated by (x0, y0) for precision.

    Returns SQL for twice the signed area and six times the signed first moments.
    """
    edges = ring_edges_sql(ring)
    cross = f"((eg.x1 - {x0}) * (eg.y2 - {y0}) - (eg.x2 - {x0}) * (eg.y1 - {y0}))"
    a2 = f"aggregate({edges}, 0D, (acc, eg) -> acc + {cross})"
    mx = f"aggregate({edges}, 0D, (acc, eg) -> acc + (eg.x1 + eg.x2 - 2 * {x0}) * {cross})"
    my = f"aggregate({edges}, 0D, (acc, eg) -> acc + (eg.y1 + eg.y2 - 2 * {y0}) * {cross})"
    return a2, mx, my


def ring_depth_sql(rings: str, idx: str) -> str:
    """How many other rings of the polygon enclose ring ``idx`` (tested at its first vertex)."""
    ring = f"{rings}[{idx}]"
    return (
        f"size(filter(sequence(0, size({rings}) - 1), j -> j != {idx} AND "
        f"{crossings_sql(f'{ring}[0].x', f'{ring}[0].y', ring_edges_sql(f'{rings}[j]'))} % 2 = 1))"
    )


def region_moments_sql(closed: str) -> tuple[str, str, str, str, str]:
    """Area and first moments of the even-odd region of a closed-rings column.

    ``closed`` must name a column already passed through :func:`closed_rings_sql`.
    A ring nested in an odd number of other rings is a hole and subtracts; every other
    ring adds, whatever its orientation. Returns SQL for (area, mx, my, x0, y0) where
    the moments are taken about (x0, y0), the polygon's first vertex.
    """
    x0 = f"{closed}[0][0].x"
    y0 = f"{closed}[0][0].y"
    a2, mx, my = _ring_terms_sql(f"{closed}[k]", x0, y0)
    sign = f"IF({ring_depth_sql(closed, 'k')} % 2 = 1, -1D, 1D)"
    per_ring = (
        f"transform(sequence(0, size({closed}) - 1), k -> named_struct("
        f"'s', {sign}, 'a2', {a2}, 'mx', {mx}, 'my', {my}))"
    )
    area = f"aggregate({per_ring}, 0D, (acc, t) -> acc + t.s * abs(t.a2)) / 2"
    mom_x = f"aggregate({per_ring}, 0D, (acc, t) -> acc + t.s * signum(t.a2) * t.mx) / 6"
    mom_y = f"aggregate({per_ring}, 0D, (acc, t) -> acc + t.s * signum(t.a2) * t.my) / 6"
    return area, mom_x, mom_y, x0, y0


def tmerc_forward_sql(lon: str, lat: str, lon0: float, lat0: float, radius: float) -> tuple[str, str]:
    """Spherical transverse Mercator (conformal) from degrees to metres about (lon0, lat0).

    Its scale error grows with the square of the distance from the central meridian,
    so areas and centroids of city-sized shapes are preserved to about 1e-5.
    """
    b = f"(cos(radians({lat})) * sin(radians({lon} - {lon0!r})))"
    easting = f"({radius!r} * atanh({b}))"
    northing = f"({radius!r} * (atan2(tan(radians({lat})), cos(radians({lon} - {lon0!r}))) - radians({lat0!r})))"
    return easting, northing


def tmerc_inverse_sql(e: str, n: str, lon0: float, lat0: float, radius: float) -> tuple[str, str]:
    """Inverse of :func:`tmerc_forward_sql`: metres back to degrees."""
    d = f"({n} / {radius!r} + radians({lat0!r}))"
    lat = f"degrees(asin(sin({d}) / cosh({e} / {radius!r})))"
    lon = f"({lon0!r} + degrees(atan2(sinh({e} / {radius!r}), cos({d}))))"
    return lon, lat


def _orient_col(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _point_segment_d2_col(px, py, x1, y1, x2, y2) -> Column:
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    t = F.when(l2 == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / l2))
    )
    return F.pow(x1 + t * dx - px, 2) + F.pow(y1 + t * dy - py, 2)


def with_segment_distance(df, a: str, b: str, out: str = "d2"):
    """Adds ``out``, the squared distance between segment structs ``a`` and ``b``.

    Computed in small projection steps (scalars, orientations, end distances) so each
    step compiles to compact generated code. Crossing segments get 0.
    """
    names = ["x1", "y1", "x2", "y2"]
    s = df.withColumns({f"_a{n}": F.col(f"{a}.{n}") for n in names} | {f"_b{n}": F.col(f"{b}.{n}") for n in names})
    ax1, ay1, ax2, ay2 = (F.col(f"_a{n}") for n in names)
    bx1, by1, bx2, by2 = (F.col(f"_b{n}") for n in names)
    s = s.withColumns(
        {
            "_o1": _orient_col(ax1, ay1, ax2, ay2, bx1, by1),
            "_o2": _orient_col(ax1, ay1, ax2, ay2, bx2, by2),
            "_o3": _orient_col(bx1, by1, bx2, by2, ax1, ay1),
            "_o4": _orient_col(bx1, by1, bx2, by2, ax2, ay2),
            "_e1": _point_segment_d2_col(bx1, by1, ax1, ay1, ax2, ay2),
            "_e2": _point_segment_d2_col(bx2, by2, ax1, ay1, ax2, ay2),
            "_e3": _point_segment_d2_col(ax1, ay1, bx1, by1, bx2, by2),
            "_e4": _point_segment_d2_col(ax2, ay2, bx1, by1, bx2, by2),
        }
    )
    crossing = (F.col("_o1") * F.col("_o2") < 0) & (F.col("_o3") * F.col("_o4") < 0)
    s = s.withColumn(out, F.when(crossing, F.lit(0.0)).otherwise(F.least("_e1", "_e2", "_e3", "_e4")))
    return s.drop(*[f"_a{n}" for n in names], *[f"_b{n}" for n in names], "_o1", "_o2", "_o3", "_o4", "_e1", "_e2", "_e3", "_e4")


def _on_box(px, py, x1, y1, x2, y2) -> Column:
    return px.between(F.least(x1, x2), F.greatest(x1, x2)) & py.between(F.least(y1, y2), F.greatest(y1, y2))


def with_segments_intersect(df, a: str, b: str, out: str = "meet"):
    """Adds boolean ``out``: closed segments ``a`` and ``b`` share at least one point."""
    names = ["x1", "y1", "x2", "y2"]
    s = df.withColumns({f"_a{n}": F.col(f"{a}.{n}") for n in names} | {f"_b{n}": F.col(f"{b}.{n}") for n in names})
    ax1, ay1, ax2, ay2 = (F.col(f"_a{n}") for n in names)
    bx1, by1, bx2, by2 = (F.col(f"_b{n}") for n in names)
    s = s.withColumns(
        {
            "_o1": _orient_col(ax1, ay1, ax2, ay2, bx1, by1),
            "_o2": _orient_col(ax1, ay1, ax2, ay2, bx2, by2),
            "_o3": _orient_col(bx1, by1, bx2, by2, ax1, ay1),
            "_o4": _orient_col(bx1, by1, bx2, by2, ax2, ay2),
        }
    )
    o1, o2, o3, o4 = (F.col(f"_o{i}") for i in range(1, 5))
    meet = (
        ((o1 * o2 < 0) & (o3 * o4 < 0))
        | ((o1 == 0) & _on_box(bx1, by1, ax1, ay1, ax2, ay2))
        | ((o2 == 0) & _on_box(bx2, by2, ax1, ay1, ax2, ay2))
        | ((o3 == 0) & _on_box(ax1, ay1, bx1, by1, bx2, by2))
        | ((o4 == 0) & _on_box(ax2, ay2, bx1, by1, bx2, by2))
    )
    return s.withColumn(out, meet).drop(*[f"_a{n}" for n in names], *[f"_b{n}" for n in names], "_o1", "_o2", "_o3", "_o4")


def disc_sql(x: str, y: str, radius: float, segments: int = 64) -> str:
    """A closed ring approximating the disc of ``radius`` around (x, y), as one-ring polygon."""
    n = int(segments)
    angle = f"(2 * pi() * (i % {n}) / {n})"
    return (
        f"array(transform(sequence(0, {n}), i -> named_struct("
        f"'x', {x} + {float(radius)!r} * cos({angle}), 'y', {y} + {float(radius)!r} * sin({angle}))))"
    )


def buffer_points(df, x: str, y: str, radius: float, segments: int = 64, out: str = "geometry"):
    """Adds polygon column ``out``: the disc of ``radius`` around each point."""
    return df.withColumn(out, F.expr(disc_sql(f"`{x}`", f"`{y}`", radius, segments)))
