"""Incidents near assets against brute force, and the distance join on small made-up shapes."""

from __future__ import annotations

import random

import numpy as np

from zonalytics.operators.proximity import PointBlocks, Segments, count_near_paths
from zonalytics.plans import assets


def _distance(px, py, path):
    """Least distance from a point to a path."""
    best = float("inf")
    for (x1, y1), (x2, y2) in zip(path, path[1:] or path):
        dx, dy = x2 - x1, y2 - y1
        t = max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
        best = min(best, ((x1 + t * dx - px) ** 2 + (y1 + t * dy - py) ** 2) ** 0.5)
    return best


def test_counts_match_distances(spark):
    """One-vertex, repeated, closed, reversed and long slanted paths; a crowded cell in parts."""
    rng = random.Random(4)
    points = [(rng.uniform(-3, 12), rng.uniform(-3, 12)) for _ in range(1500)] + [(5.0, 5.0)] * 50
    points += [(5 + rng.random() / 9, 5 + rng.random() / 9) for _ in range(300)]
    paths = [[(rng.uniform(0, 9), rng.uniform(0, 9)) for _ in range(rng.choice([1, 2, 5, 9]))] for _ in range(40)]
    paths += [paths[3][::-1], [(0.0, 0.0), (40.0, 37.0)], [(2.0, 2.0)] * 3, [(100.0, 100.0)], [(5.0, 6.0)]]
    rows = spark.createDataFrame(list(enumerate(paths)), "id long, path array<struct<x double, y double>>")
    odd = [(None, 1.0), (float("nan"), 1.0)]
    df = spark.createDataFrame(points + odd, "x double, y double")
    got = {r.id: r.n for r in count_near_paths(df, rows, 1.0, busy=40).collect()}
    want = {k: sum(_distance(x, y, path) <= 1 for x, y in points) for k, path in enumerate(paths)}
    assert {k: got.get(k, 0) for k in want} == want
    assert got[3] == got[40]


def test_only_points_at_the_rim_are_compared(monkeypatch):
    """Four times the points around a path cost about twice the distances, not four times."""
    rng, asked = np.random.default_rng(2), []
    distance2 = Segments.distance2
    monkeypatch.setattr(Segments, "distance2", lambda self, path, px, py: asked.append(len(px)) or distance2(self, path, px, py))
    x, y = rng.uniform(0, 4, (2, 30))
    paths = Segments(np.arange(31), x, y, x, y)
    costs = []
    for size in (50_000, 200_000):
        px, py = rng.uniform(0, 4, (2, size))
        asked.clear()
        got = PointBlocks(px, py, np.ones(size, int)).near(paths, 1.0)
        assert got.tolist() == [int(((px - a) ** 2 + (py - b) ** 2 <= 1).sum()) for a, b in zip(x, y)]
        costs.append(sum(asked))
    assert costs[1] < 2.5 * costs[0] and costs[1] < 0.05 * 30 * 200_000


def test_tables_match_brute_force(check, small_root, data_dir):
    rows = check(assets.thefts_near_assets, assets.THEFTS_NEAR_ASSETS_SQL, small_root)
    assert any(n for _, _, n in rows)
    check(assets.thefts_near_assets, assets.THEFTS_NEAR_ASSETS_SQL, str(data_dir / "odd"))
