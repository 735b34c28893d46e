"""Patterns of circumstances and series of incidents, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from zonalytics.operators.components import connected_components
from zonalytics.plans import patterns, series


def _plain(text):
    letters = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M"))
    text = " ".join(letters.lower().split())
    return text if text and text != "sin dato" else None


def _patterns(rows, names):
    sets = [sorted((f"{a}={_plain(r[a])}" for a in names if _plain(r[a])), key=str.encode) for r in rows]
    n = Counter(c for s in sets for k in range(1, len(s) + 1) for c in itertools.combinations(s, k))
    total = len(rows)
    return {k: (v, v / total / math.prod(n[i,] / total for i in k)) for k, v in n.items() if len(k) > 1 and 100 * v >= total}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patterns_match_plain_version(spark, data_dir, folder):
    root = str(data_dir / folder)
    want = _patterns(spark.read.parquet(f"{root}/thefts.parquet").collect(), patterns.ATTRIBUTES)
    got = patterns.theft_patterns(spark, root).collect()
    assert len(got) == len(want) > 50
    for r in got:
        assert (r.n, r.lift) == pytest.approx(want[tuple(r["items"])])


def test_pattern_at_the_limit_and_empty_table(spark):
    rows = [("x", "y")] * 7 + [("x", None)] * 300 + [("z", "y")] * 6 + [("Z ", " ")] * 387
    df = spark.createDataFrame(rows, "a string, b string")
    assert [(r["items"], r.n) for r in patterns.frequent_patterns(df, ["a", "b"]).collect()] == [(["a=x", "b=y"], 7)]
    assert not patterns.frequent_patterns(df.limit(0), ["a", "b"]).collect()


def _groups(nodes, linked):
    """Plain union of linked nodes."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(201, 200), (200, 202), (202, 201), (5, 5), (300, 300)]
    links += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(160)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [(a, b) for a, b in links if a != b]
    nodes = {n for link in real for n in link}
    assert {r.node: r.component for r in got} == _groups(nodes, real) and len(got) == len(nodes)
    assert not connected_components(spark.createDataFrame([], "a long, b long")).collect()


def _series(rows):
    """Plain series: sorted (method, weapon, first, last, events, box)."""
    events = {(r.fecha_hecho, r.longitud, r.latitud, _plain(r.modalidad), _plain(r.arma_medio)) for r in rows if None not in (r.latitud, r.longitud)}
    by_method = defaultdict(list)
    for at, x, y, method, weapon in events:
        if method and weapon and x == x and y == y:
            by_method[method, weapon].append((at, x, y))
    out = []
    for key, of_method in by_method.items():
        near = [
            (i, j)
            for i, (t, x, y) in enumerate(of_method)
            for j, (u, v, w) in enumerate(of_method[:i])
            if abs((t.date() - u.date()).days) <= 14 and math.sqrt((x - v) * (x - v) + (y - w) * (y - w)) * 110600 <= 200
        ]
        groups = defaultdict(list)
        for i, g in _groups(range(len(of_method)), near).items():
            groups[g].append(of_method[i])
        for g in groups.values():
            if len(g) > 1:
                at, x, y = zip(*g)
                out.append((*key, min(at), max(at), len(g), min(x), min(y), max(x), max(y)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_series_match_plain_version(spark, data_dir, folder):
    root = str(data_dir / folder)
    want = _series(spark.read.parquet(f"{root}/thefts.parquet").collect())
    assert want and sorted(map(tuple, series.theft_series(spark, root).collect())) == want


def test_series_across_busy_cells(spark, tmp_path):
    """Made-up incidents so dense that series are made of many cells, some of which barely meet."""
    rng = random.Random(8)
    start, step = dt.datetime(2020, 1, 1), 200 / 110600
    rows = []
    for _ in range(900):
        at = start + dt.timedelta(days=rng.randrange(90), hours=rng.randrange(24))
        rows.append((at, 6.2 + rng.random() * step * 9, -75.5 + rng.random() * step * 9, rng.choice(["Atraco", " atráco "]), rng.choice(["Arma", "Ninguna", "Sin dato"])))
    df = spark.createDataFrame(rows + rows[:50], "fecha_hecho timestamp_ntz, latitud double, longitud double, modalidad string, arma_medio string")
    df.write.parquet(str(tmp_path / "thefts.parquet"))
    got = series.theft_series(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == _series(df.collect()) and len(got) > 5


def test_cells_meet_across_blocks_and_only_within_reach(spark):
    """Cells of one event each, on both sides of a block's border, negative ones included."""
    side = 200 / 110_600 / 2**0.5
    places = [(bx, by, t) for bx in (-9, -8, -7, 6, 7, 8, 10, 11) for by in (-1, 0, 15, 17) for t in (0, 1, 2)]
    made_up = [(i, "atraco", "arma", t, bx, by, [((bx + 0.5) * side, (by + 0.5) * side, t * 15 + 14 * (i % 2))]) for i, (bx, by, t) in enumerate(places)]
    schema = "cell long, modalidad string, arma_medio string, t long, bx long, by long, ends array<struct<x double, y double, day int>>"
    got = series.cell_pairs(spark.createDataFrame(made_up, schema), 200.0, 14).collect()
    want = {
        frozenset((a[0], b[0]))
        for a, b in itertools.combinations(made_up, 2)
        if math.dist(a[6][0][:2], b[6][0][:2]) * 110_600 <= 200 and abs(a[6][0][2] - b[6][0][2]) <= 14
    }
    assert len(got) == len(want) and {frozenset((r.a, r.b)) for r in got} == want
    assert all(r.linked for r in got)
