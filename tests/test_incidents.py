"""Incident jobs against their brute-force SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from zonalytics.operators import profiling
from zonalytics.operators.spatial import group_index, locate_points, locate_points_in_groups, region_index
from zonalytics.plans import incidents as inc
from zonalytics.schema import THEFT_SCHEMA

SQL_JOBS = [
    (inc.weekly_zone_counts, inc.WEEKLY_ZONE_COUNTS_SQL),
    (inc.point_in_zone, inc.POINT_IN_ZONE_SQL),
    (inc.yearly_counts, inc.YEARLY_COUNTS_SQL),
    (inc.theft_incidents, inc.THEFT_INCIDENTS_SQL),
    (inc.coordinate_audit, inc.COORDINATE_AUDIT_SQL),
    (inc.uninformative_columns, inc.UNINFORMATIVE_COLUMNS_SQL),
    (inc.null_counts, inc.NULL_COUNTS_SQL),
    (inc.distinct_values, inc.DISTINCT_VALUES_SQL),
    (inc.value_counts, inc.VALUE_COUNTS_SQL),
    (inc.binned_density, inc.BINNED_DENSITY_SQL),
    (inc.top_zones_by_thefts, inc.TOP_ZONES_BY_THEFTS_SQL),
    (inc.monthly_matrix, inc.MONTHLY_MATRIX_SQL),
    (inc.unpivot_months, inc.UNPIVOT_MONTHS_SQL),
    (inc.weekly_panel, inc.WEEKLY_PANEL_SQL),
    (inc.district_yearly_counts, inc.DISTRICT_YEARLY_COUNTS_SQL),
    (inc.count_thefts_per_block, inc.COUNT_THEFTS_PER_BLOCK_SQL),
    (inc.incident_cleaning, inc.INCIDENT_CLEANING_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_job_matches_brute_force_sql(check, small_root, job, sql):
    check(job, sql, small_root)


def test_odd_tables(check, data_dir):
    root = str(data_dir / "odd")
    check(inc.weekly_zone_counts, inc.WEEKLY_ZONE_COUNTS_SQL, root)
    check(inc.uninformative_columns, inc.UNINFORMATIVE_COLUMNS_SQL, root)


def test_approx_profile_within_tolerance(spark, duck, small_root):
    got = dict(inc.approx_column_profile(spark, small_root).collect())
    exact = dict(duck(small_root).execute(inc.APPROX_COLUMN_PROFILE_SQL).fetchall())
    assert set(got) == set(exact)
    for name, n in exact.items():
        if n <= 1000:
            assert got[name] == n, name
        else:
            assert abs(got[name] - n) <= 0.05 * n, name


def _square(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


@pytest.fixture()
def tiles(spark):
    """Two unit squares sharing an edge, a square with a hole, and its filler."""
    rows = [
        (1, "A", [_square(0.0, 0.0, 1.0, 1.0)]),
        (2, "A", [_square(1.0, 0.0, 2.0, 1.0)]),
        (3, "B", [_square(3.0, 0.0, 6.0, 3.0), list(reversed(_square(4.0, 1.0, 5.0, 2.0)))]),
        (4, "C", [_square(4.0, 1.0, 5.0, 2.0)]),
    ]
    return spark.createDataFrame(rows, "id long, grp string, geometry array<array<struct<x double, y double>>>")


@pytest.mark.parametrize("cell", [0.3, 1.0, 7.0])
def test_point_location_edge_cases(spark, tiles, cell):
    pts = spark.createDataFrame(
        [
            (1, 0.5, 0.5),  # inside 1
            (2, 1.0, 0.5),  # shared edge of 1 and 2
            (3, 1.0, 1.0),  # shared corner
            (4, 4.5, 1.5),  # inside the hole: the filler only
            (5, 3.5, 0.5),  # inside the holed square
            (6, 2.5, 2.5),  # outside everything
            (7, None, 1.0),
            (8, float("nan"), 1.0),
            (9, 4.0, 1.0),  # hole corner: host and filler
        ],
        "pid int, x double, y double",
    )
    index = region_index(tiles, "id", ["grp"], cell=cell)
    got = sorted((r.pid, r.id) for r in locate_points(pts, index, "x", "y", cell).collect())
    assert got == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (4, 4), (5, 3), (9, 3), (9, 4)]
    grouped = group_index(index, "grp")
    got_groups = sorted((r.pid, r.grp) for r in locate_points_in_groups(pts, grouped, "grp", "x", "y", cell).collect())
    assert got_groups == [(1, "A"), (2, "A"), (3, "A"), (4, "C"), (5, "B"), (9, "B"), (9, "C")]


def test_buffer_location(spark, tiles):
    pts = spark.createDataFrame([(1, 2.05, 0.5), (2, 2.2, 0.5)], "pid int, x double, y double")
    index = region_index(tiles, "id", cell=0.5, pad=0.1)
    got = sorted((r.pid, r.id) for r in locate_points(pts, index, "x", "y", 0.5, pad=0.1).collect())
    assert got == [(1, 2)]


def test_profiles_treat_nan_as_missing(spark):
    df = spark.createDataFrame(
        [(1.0, "a", None), (float("nan"), "a", None), (1.0, "A", None)], "v double, s string, e string"
    )
    assert sorted(tuple(r) for r in profiling.uninformative_columns(df).collect()) == [("e", 0), ("v", 1)]
    assert dict(profiling.null_counts(df).collect()) == {"v": 1, "s": 0, "e": 3}


def test_week_labels_pair_calendar_year_with_iso_week(spark):
    from zonalytics.functions.columns import with_week_period

    df = spark.createDataFrame(
        [(dt.datetime(2018, 12, 31, 10),), (dt.datetime(2022, 1, 1),)], "fecha_hecho timestamp_ntz"
    )
    got = [r.period for r in with_week_period(df).orderBy("fecha_hecho").collect()]
    assert got == ["2018_1", "2022_52"]


def test_plan_uses_hash_join_without_python(spark, small_root):
    located = inc.point_in_zone(spark, small_root)
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_equal_rows_are_found_without_their_full_width(spark, tmp_path):
    """Rows that differ only in a column which the result doesn't show are two records."""
    common = {"fecha_hecho": dt.datetime(2020, 5, 1, 12), "bien": "celular", "cantidad": 1.0}
    made_up = [common, common, common | {"color": ""}, common | {"color": "rojo"}, common | {"modelo": "rojo"}]
    rows = [tuple(r.get(c) for c in THEFT_SCHEMA.names) for r in made_up]
    spark.createDataFrame(rows, THEFT_SCHEMA).write.parquet(str(tmp_path / "thefts.parquet"))
    found = inc.theft_incidents(spark, str(tmp_path))
    assert [(r.n_goods, r.goods) for r in found.collect()] == [(4, ["celular"])]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "color" in line]
