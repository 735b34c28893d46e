"""The metre grid against a published worked example, and back to degrees."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zonalytics.functions.projection import MetreGrid

# The British National Grid on the Airy 1830 ellipsoid.
BRITISH = MetreGrid(-2.0, 49.0, 0.9996012717, 400000.0, -100000.0, 6377563.396, 1 - 6356256.909 / 6377563.396)


def test_known_point(spark):
    """The worked example of the Ordnance Survey's guide to coordinate systems."""
    place = (1 + 43 / 60 + 4.5177 / 3600, 52 + 39 / 60 + 27.2531 / 3600)
    row = spark.createDataFrame([(place,), (None,)], "p struct<x double, y double>").select(BRITISH.to_metres(F.col("p")).alias("m"))
    got, nothing = (r.m for r in row.collect())
    assert (got.x, got.y) == pytest.approx((651409.903, 313177.270), abs=2e-3)
    assert nothing.x is None and nothing.y is None


@pytest.mark.parametrize("grid", [BRITISH, MetreGrid(-75.5636, 6.2518), MetreGrid(0.0, 0.0, 0.9996)])
def test_round_trip(spark, grid):
    points = [(grid.lon + dx, lat) for dx in (-3.0, -0.1, 0.0, 2.5) for lat in (-60.0, 0.0, grid.lat, 6.3, 71.0)]
    df = spark.createDataFrame([(p,) for p in points], "p struct<x double, y double>")
    for r in df.select("p", grid.to_degrees(grid.to_metres(F.col("p"))).alias("q")).collect():
        assert math.dist(r.p, r.q) < 1e-11
