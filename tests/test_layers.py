"""Zone layer, graph, panel, places, feature and lake jobs against brute-force SQL and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from zonalytics.plans import correlation, features, lake, panel, places

SQL_JOBS = [
    (panel.lag_windows, panel.LAG_WINDOWS_SQL),
    (panel.standardize_by_period, panel.STANDARDIZE_BY_PERIOD_SQL),
    (panel.temporal_split, panel.TEMPORAL_SPLIT_SQL),
    (panel.snapshot_mse, panel.SNAPSHOT_MSE_SQL),
    (places.flatten_place_pages, places.FLATTEN_PLACE_PAGES_SQL),
    (places.response_audit, places.RESPONSE_AUDIT_SQL),
    (places.validate_place_types, places.VALIDATE_PLACE_TYPES_SQL),
    (places.place_dedupe, places.PLACE_DEDUPE_SQL),
    (places.place_enrichment, places.PLACE_ENRICHMENT_SQL),
    (features.corridor_join, features.CORRIDOR_JOIN_SQL),
    (features.count_lines_per_zone, features.COUNT_LINES_PER_ZONE_SQL),
    (features.count_points_per_zone, features.COUNT_POINTS_PER_ZONE_SQL),
    (features.within_buffer, features.WITHIN_BUFFER_SQL),
    (lake.lake_staged_etl, lake.LAKE_STAGED_ETL_SQL),
    (lake.lake_observability, lake.LAKE_OBSERVABILITY_SQL),
    (lake.column_profile, lake.COLUMN_PROFILE_SQL),
    (lake.dataset_profile, lake.DATASET_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_job_matches_brute_force_sql(check, small_root, job, sql):
    check(job, sql, small_root)


@pytest.mark.parametrize(
    "job,sql",
    [(lake.column_profile, lake.COLUMN_PROFILE_SQL), (places.place_dedupe, places.PLACE_DEDUPE_SQL)],
    ids=["column_profile", "place_dedupe"],
)
def test_odd_tables(check, data_dir, job, sql):
    check(job, sql, str(data_dir / "odd"))


def test_correlation_matches_brute_force_sql(check, small_root):
    check(correlation.correlation_matrix, correlation.CORRELATION_MATRIX_SQL, small_root, rel=1e-7)
    check(correlation.prune_correlated, correlation.PRUNE_CORRELATED_SQL, small_root, rel=1e-7)


def _square(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def test_panel_laws(spark, small_root):
    from zonalytics.plans.incidents import weekly_panel, weekly_zone_counts

    counts = weekly_zone_counts(spark, small_root)
    panel_df = weekly_panel(spark, small_root)
    n_zones = counts.select("zone_key").distinct().count()
    n_periods = counts.select("period").distinct().count()
    assert panel_df.count() == n_zones * n_periods
    assert panel_df.agg(F.sum("casos")).first()[0] == counts.agg(F.sum("n")).first()[0]
    windows = panel.lag_windows_of(panel_df)
    assert windows.count() == n_zones * (n_periods - 4)


def test_lag_windows_on_a_series(spark):
    df = spark.createDataFrame(
        [("z", f"2018_{w}", w, c) for w, c in zip(range(1, 7), range(1, 7))],
        "zone_key string, period string, semana int, casos long",
    )
    got = sorted((r.snapshot, r.x, r.y) for r in panel.lag_windows_of(df).collect())
    assert got == [(0, [1, 2, 3, 4], 5), (1, [2, 3, 4, 5], 6)]


@pytest.mark.parametrize("tail", [0, 1, 5, 30])
def test_trim_drops_labels_after_last_gap(spark, tail):
    weeks = [(2021, w) for w in range(1, 11)] + [(2022, w) for w in range(20, 20 + tail)]
    df = spark.createDataFrame([("z", f"{y}_{w}", w, 1) for y, w in weeks], "zone_key string, period string, semana int, casos long")
    assert {r.period for r in panel.trim_periods_of(df).collect()} == {f"2021_{w}" for w in range(1, 11)}


def test_diffusion_divides_by_out_degree(spark):
    signal = spark.createDataFrame([(0, 1, [4.0]), (0, 2, [8.0])], "snapshot int, node int, x array<double>")
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 1)], "src_node int, dst_node int")  # node 3 has no signal
    got = {(r.node, r.hop): r.f for r in panel.diffusion_features_of(signal, edges, hops=2, width=1).collect()}
    assert got == {(1, 0): [4.0], (2, 0): [8.0], (1, 1): [4.0], (2, 1): [4.0]}


def test_staged_etl_keeps_carriage_returns(spark):
    raw = spark.createDataFrame(
        [("f.csv", "1", "2", "3.0", "a\nb\r\nc", None, "")],
        "file_name string, comuna string, barrio string, shape__are string, nro_casos string, nro_venteros string, ingest_time string",
    )
    row = lake.staged_etl(raw).first()
    assert row.nro_casos == "a b\r c" and row.nro_venteros == "0" and row.ingest_time == ""
    assert "comuna" not in row.asDict()


def test_contract_typing_edge_cases(spark):
    raw = spark.createDataFrame(
        [(" 3.7 ", "1.005", "31-02-2023"), ("07", "n/a", "01-04-2023"), ("NaN", "-", "1-4-2023")],
        "nro_casos string, nro_venteros string, ingest_time string",
    )
    rows = lake.type_to_contract(raw).select("nro_casos", "nro_venteros", "ingest_time").collect()
    assert rows[0].nro_casos == 3 and str(rows[0].nro_venteros) == "1.01" and rows[0].ingest_time is None
    assert rows[1].nro_casos == 7 and rows[1].nro_venteros is None and str(rows[1].ingest_time) == "2023-04-01"
    assert rows[2].nro_casos is None and rows[2].ingest_time is None
