"""The current row of each zone, and how far place searches reach."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from zonalytics.plans import coverage, current_zones
from zonalytics.schema import FEATURE_CONTRACT_COLUMNS, PLACE_TYPES
from zonalytics.sources.datasets import read_dataset


def test_current_zones_match_brute_force(check, small_root, data_dir):
    for root in (small_root, str(data_dir / "sf0.1"), str(data_dir / "odd")):
        assert check(current_zones.current_zone_features, current_zones.CURRENT_ZONE_FEATURES_SQL, root)


def _landed(spark, rows):
    """Made-up landed rows: file, day of arrival, zone, three values and date."""
    names = ["comuna", "barrio", "nro_casos", "nro_bares", "geometry", "ingest_time"]
    df = spark.createDataFrame(rows, "file_name string, landed_at string, " + ", ".join(f"{n} string" for n in names))
    rest = [F.lit(None).cast("string").alias(c) for c in FEATURE_CONTRACT_COLUMNS if c not in names]
    return df.select("*", *rest).withColumn("landed_at", F.expr("cast(landed_at as timestamp_ntz)"))


def test_merging_in_any_order_keeps_newer_good_values(spark, tmp_path):
    files = [
        _landed(spark, [("a", "2020-01-03", "1", "2", "5", "7", "P", "01-01-2020"), ("a", "2020-01-03", "1", "2", "6", None, " ", None)]),
        _landed(spark, [("b", "2020-01-02", "1", "2", "x", "", "\n", "09-01-2020"), ("b", "2020-01-02", None, "2", "9", "9", "Q", "10-01-2020")]),
        _landed(spark, [("c", "2020-01-09", "01", "2", "1", "1", "Z", "31-02-2020"), ("c", "2020-01-09", "3", "4", None, "n/a", None, "-")]),
    ]
    results = []
    for k, order in enumerate([(0, 1, 2), (2, 1, 0, 1)]):
        for i in order:
            current_zones.merge_files(files[i], str(tmp_path / str(k)))
        rows = current_zones.current_values(read_dataset(spark, str(tmp_path / str(k))))
        results.append(sorted((r.comuna, r.barrio, r.nro_casos, r.nro_bares and int(r.nro_bares), r.geometry, str(r.as_of)) for r in rows.collect()))
    assert results[0] == results[1] == [(1, 2, 6, 7, "P", "2020-01-10"), (3, 4, None, None, None, "None")]


def test_a_later_run_reads_only_new_files(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "zone_stats_raw.parquet")
    _landed(spark, [("a", "2020-01-03", "1", "2", "5", "7", "P", "01-01-2020")]).write.parquet(table)
    seen, merge = [], current_zones.merge_files
    monkeypatch.setattr(current_zones, "merge_files", lambda batch, to: (seen.append({r.file_name for r in batch.collect()}), merge(batch, to)))
    for k in range(3):
        rows = current_zones.current_zone_features(spark, str(tmp_path), str(tmp_path / "kept")).collect()
        if k == 0:
            _landed(spark, [("b", "2020-02-03", "1", "2", "8", None, "", "01-02-2020")]).write.mode("append").parquet(table)
    assert seen == [{"a"}, {"b"}] and [(r.nro_casos, r.nro_bares) for r in rows] == [(8, 7)]


def _covered(pages, zones):
    """Plain coverage: {(OBJECTID, type): (searches, covered)}."""
    answers = defaultdict(dict)
    for p in pages:
        try:
            body = json.loads(p.body or "")
        except ValueError:
            continue
        kind = p.place_type.strip()
        if kind in PLACE_TYPES and body.get("status") in ("OK", "ZERO_RESULTS"):
            of_page = answers[p.run_id, p.zone_code, kind]
            of_page[p.page] = max(of_page.get(p.page, (0, 0)), (p.attempt, p.fetch_id, p, body))
    out = {(z.OBJECTID, t): (0, False) for z in zones if z.CODIGO is not None for t in PLACE_TYPES}
    by_code = {z.CODIGO: z for z in zones if z.CODIGO is not None}
    for (_, code, kind), of_page in answers.items():
        if code not in by_code or 1 not in of_page:
            continue
        counted = [of_page[k][2:] for k in (1, 2, 3) if all(j in of_page for j in range(1, k + 1))]
        last = counted[-1][1]
        covers = len(last.get("results") or []) < 20 if len(counted) == 3 else last.get("next_page_token") is None
        corners = [(c.x, c.y) for ring in by_code[code].geometry for c in ring]
        for p, body in counted:
            if p.lng is not None and p.lat is not None:
                spots = [r["geometry"]["location"] for r in body.get("results") or []]
                far = max((x - p.lng) * (x - p.lng) + (y - p.lat) * (y - p.lat) for x, y in corners)
                covers |= any((s["lng"] - p.lng) * (s["lng"] - p.lng) + (s["lat"] - p.lat) * (s["lat"] - p.lat) >= far for s in spots)
        key = by_code[code].OBJECTID, kind
        out[key] = out[key][0] + 1, out[key][1] or covers
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_coverage_matches_plain_version(spark, data_dir, folder):
    root = str(data_dir / folder)
    pages, zones = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("place_pages", "zones"))
    # Without every third page, some searches break off.
    for some in (pages, pages.where("fetch_id % 3 > 0")):
        rows = coverage.coverage_of(some, zones).collect()
        want = _covered(some.collect(), zones.collect())
        assert {(r.OBJECTID, r.place_type): (r.n_searches, r.covered) for r in rows} == want and len(rows) == len(want)
    assert any(n for n, _ in want.values())


def test_search_that_ends_inside_the_zone_does_not_cover_it(spark):
    """Made-up pages around the middle of a square zone that is two degrees wide."""
    square = [{"x": x, "y": y} for x, y in ((-1.0, -1.0), (1.0, -1.0), (1.0, 1.0), (-1.0, 1.0), (-1.0, -1.0))]
    zones = spark.createDataFrame([(7, "01", [square]), (8, None, [square])], "OBJECTID long, CODIGO string, geometry array<array<struct<x double, y double>>>")
    spots = {
        "atm": [(1, [0.5] * 20, "more")],  # a further page was offered, but never answered
        "bank": [(1, [0.5, 1.0], "more")],  # reaches the corners
        "bar": [(1, [0.5], None)],  # the list ended
        "cafe": [(1, [0.1], "more"), (2, [0.2], "more"), (3, [0.3] * 20, None)],  # the last page is full
        "gym": [(1, [0.1], "more"), (2, [0.2], "more"), (3, [0.3] * 19, None)],
        "police": [(1, [0.1], "more"), (3, [9.0], None)],  # the second page is lost
        "store": [(2, [9.0], None)],
    }
    rows = []
    for kind, pages in spots.items():
        for page, places, token in pages:
            results = [{"geometry": {"location": {"lat": d, "lng": d}}} for d in places]
            body = json.dumps({"status": "OK", "results": results} | ({"next_page_token": token} if token else {}))
            rows.append((len(rows), 1, "01", 0.0, 0.0, f" {kind}", page, 1, body))
    schema = "fetch_id long, run_id long, zone_code string, lat double, lng double, place_type string, page int, attempt int, body string"
    pages = spark.createDataFrame(rows, schema)
    got = {(r.OBJECTID, r.place_type): (r.n_searches, r.covered) for r in coverage.coverage_of(pages, zones).collect()}
    assert got == _covered(pages.collect(), zones.collect())
    searched = {k: c for (_, k), (n, c) in got.items() if n}
    assert searched == {"atm": False, "bank": True, "bar": True, "cafe": False, "gym": True, "police": False}
