"""Transverse Mercator grids on an ellipsoid, as column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Passes of the inverse; each one leaves less than a hundredth of the error.
PASSES = 8


@dataclass(frozen=True)
class MetreGrid:
    """A grid in metres with its true origin in degrees; by default on the GRS 80 ellipsoid.

    ``easting`` and ``northing`` are the grid's coordinates at the origin, ``scale`` is its scale
    on the central meridian.
    """

    lon: float
    lat: float
    scale: float = 1.0
    easting: float = 0.0
    northing: float = 0.0
    semi_major: float = 6378137.0
    flattening: float = 1 / 298.257222101

    @property
    def _radius(self) -> float:
        """Metres per radian along the meridian, on average."""
        n = self.flattening / (2 - self.flattening)
        return self.scale * self.semi_major / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    def _shift(self, north, east, m=F):
        """What the ellipsoid adds to spherical coordinates (Krüger's series to the third order)."""
        n = self.flattening / (2 - self.flattening)
        series = [n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16, 13 * n**2 / 48 - 3 * n**3 / 5, 61 * n**3 / 240]
        terms = [(2 * k, a) for k, a in enumerate(series, 1)]
        to_north = sum(a * m.sin(k * north) * m.cosh(k * east) for k, a in terms)
        return to_north, sum(a * m.cos(k * north) * m.sinh(k * east) for k, a in terms)

    def _conformal(self, tangent, m=F):
        """Tangent of the latitude on the sphere that keeps angles, from that on the ellipsoid."""
        e = math.sqrt(self.flattening * (2 - self.flattening))
        s = m.sinh(e * m.atanh(e * tangent / m.sqrt(1 + tangent * tangent)))
        return tangent * m.sqrt(1 + s * s) - s * m.sqrt(1 + tangent * tangent)

    @property
    def _origin(self) -> float:
        """The origin's distance from the equator, in radians along the meridian."""
        north = math.atan(self._conformal(math.tan(math.radians(self.lat)), math))
        return north + self._shift(north, 0.0, math)[0]

    def to_metres(self, point: Column) -> Column:
        """A point ``(x, y)`` in degrees of longitude and latitude, moved to the grid."""
        lon, tangent = F.radians(point["x"] - self.lon), self._conformal(F.tan(F.radians(point["y"])))
        north, east = F.atan2(tangent, F.cos(lon)), F.asinh(F.sin(lon) / F.sqrt(tangent * tangent + F.cos(lon) * F.cos(lon)))
        more_north, more_east = self._shift(north, east)
        x = self.easting + self._radius * (east + more_east)
        return F.struct(x.alias("x"), (self.northing + self._radius * (north + more_north - self._origin)).alias("y"))

    def to_degrees(self, point: Column) -> Column:
        """A point of the grid, moved back to degrees. Both steps of the way are solved in passes."""
        north = (point["y"] - self.northing) / self._radius + self._origin
        east = (point["x"] - self.easting) / self._radius
        passes = F.sequence(F.lit(1), F.lit(PASSES))

        def unshift(at: Column, _: Column) -> Column:
            more_north, more_east = self._shift(at["n"], at["e"])
            return F.struct((north - more_north).alias("n"), (east - more_east).alias("e"))

        def on_sphere(at: Column) -> Column:
            tangent = F.sin(at["n"]) / F.sqrt(F.sinh(at["e"]) * F.sinh(at["e"]) + F.cos(at["n"]) * F.cos(at["n"]))
            lon = self.lon + F.degrees(F.atan2(F.sinh(at["e"]), F.cos(at["n"])))
            return F.struct(lon.alias("x"), tangent.alias("t"))

        sphere = F.aggregate(passes, F.struct(north.alias("n"), east.alias("e")), unshift, on_sphere)
        start = F.struct(sphere["x"].alias("x"), sphere["t"].alias("t"), sphere["t"].alias("y"))

        def closer(at: Column, _: Column) -> Column:
            return F.struct(at["x"].alias("x"), at["t"].alias("t"), (at["y"] + at["t"] - self._conformal(at["y"])).alias("y"))

        return F.aggregate(passes, start, closer, lambda at: F.struct(at["x"].alias("x"), F.degrees(F.atan(at["y"])).alias("y")))
