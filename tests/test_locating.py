"""Incidents placed by position, code or name, against brute force and on made-up zones."""

from __future__ import annotations

from zonalytics.plans import locating


def test_tables_match_brute_force(check, small_root, data_dir):
    rows = check(locating.resolve_theft_zone, locating.RESOLVE_THEFT_ZONE_SQL, small_root)
    assert {"point", "code", "name", None} >= {r[-1] for r in rows} > {"point", None}
    check(locating.resolve_theft_zone, locating.RESOLVE_THEFT_ZONE_SQL, str(data_dir / "odd"))


def _square(x):
    return [[{"x": float(a), "y": float(b)} for a, b in [(x, 0), (x + 1, 0), (x + 1, 1), (x, 1), (x, 0)]]]


def test_each_rule_decides_only_alone(spark):
    zones = [
        (1, "0101", "01", "01", "San José", _square(0)),
        (2, "0102", "01", "02", "La Peña ", _square(1)),
        (3, "0103", "01", "03", "Centro", _square(2)),
        (4, None, "50", None, "centro", _square(3)),
    ]
    schema = "OBJECTID long, CODIGO string, COMUNA string, BARRIO string, NOMBRE_BAR string, geometry array<array<struct<x double, y double>>>, zone_key string"
    zones = spark.createDataFrame([(*z, None) for z in zones], schema)
    nan = float("nan")
    cases = [
        ((0.5, 0.5, "0102", "Centro"), (1, "point")),
        ((0.5, 1.0, " 102\t", None), (2, "code")),  # a shared border; the code lacks its zero
        ((0.5, 1.0, None, "SAN  JOSÉ"), (1, "name")),
        ((nan, 0.5, "", "la pena"), (2, "name")),
        ((None, None, "  ", " "), (None, None)),
        ((9.0, 9.0, "000", "CENTRO"), (None, None)),  # two zones have this name
        ((None, 0.5, "999", "Sin dato"), (None, None)),
    ]
    rows = [(k, *given) for k, (given, _) in enumerate(cases * 2)]
    incidents = spark.createDataFrame(rows, "k int, latitud double, longitud double, codigo_barrio string, nombre_barrio string")
    got = {r.k: (r.OBJECTID, r.method) for r in locating.resolve_zones(incidents, zones).collect()}
    assert got == {k: want for k, (_, want) in enumerate(cases * 2)}
