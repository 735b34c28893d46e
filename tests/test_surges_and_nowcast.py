"""Weekly surges and the correction for late reports, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pytest

from zonalytics.plans import nowcast, surges
from zonalytics.plans.incidents import POINT_IN_ZONE_SQL


def _scores(counts, history=52):
    """Plain surge scores of one zone's weeks."""
    score, out = 0.0, []
    for i in range(history, len(counts)):
        past = counts[i - history : i]
        mean = sum(past) / history
        spread = max(1.0, math.sqrt(sum((x - mean) ** 2 for x in past) / history))
        score = (0.0 if score > 4 + 1e-9 else score) + (counts[i] - mean) / spread - 0.5
        score = score if score >= 1e-9 else 0.0
        out.append((counts[i], mean, score, score > 4 + 1e-9))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_surges_match_plain_version(spark, duck, data_dir, folder):
    root = str(data_dir / folder)
    con = duck(root)
    hits = Counter((r[0], r[1].date() - dt.timedelta(r[1].weekday())) for r in con.execute(f"SELECT OBJECTID, fecha_hecho FROM ({POINT_IN_ZONE_SQL})").fetchall())
    weeks = [dt.date(2018, 1, 1) + dt.timedelta(7 * i) for i in range(261)]
    got = {(r.OBJECTID, r.week): r[2:] for r in surges.zone_surges(spark, root).collect()}
    zones = [r[0] for r in con.execute("SELECT OBJECTID FROM zones").fetchall()]
    assert len(got) == 209 * len(zones)
    alerts = 0
    for zone in zones:
        for week, want in zip(weeks[52:], _scores([hits[zone, w] for w in weeks])):
            assert got[zone, week] == pytest.approx(want, abs=1e-8)
            alerts += want[3]
    assert alerts


def test_small_lasting_excess_raises_an_alert_and_starts_again(spark):
    counts = [10] * 52 + [12] * 5 + [10] * 3
    days = [(1, dt.date(2020, 1, 6) + dt.timedelta(7 * i), n) for i, n in enumerate(counts)]
    df = spark.createDataFrame(days + [(2, d, 0) for _, d, _ in days], "area int, week date, n long")
    rows = surges.cumulative_surges(df, "area", "week").orderBy("area", "week").collect()
    assert [r.alert for r in rows if r.area == 1].index(True) == 2
    assert [r.score for r in rows if r.area == 1] == pytest.approx([s for _, _, s, _ in _scores(counts)], abs=1e-9)
    assert {r.score for r in rows if r.area == 2} == {0.0}


def _factors(rows):
    """Plain correction factors of (event month, record month) pairs."""
    first, last = min(e for e, _ in rows), max(r for _, r in rows)
    growth = {}
    for d in range(1, last - first + 1):
        old = [r - e for e, r in rows if e <= last - d]
        before = sum(x < d for x in old)
        growth[d] = sum(x <= d for x in old) / before if before else 1.0
    return {e: math.prod(g for d, g in growth.items() if d > last - e) for e, _ in rows}


def _months(event, stamp):
    month = event.year * 12 + event.month - 1
    try:
        at = dt.datetime.strptime(stamp or "", "%Y-%m-%d %H:%M:%S") if re.fullmatch(r"[\d: -]{19}", stamp or "") else event
    except ValueError:
        at = event
    return month, max(month, at.year * 12 + at.month - 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nowcast_matches_plain_version(spark, duck, data_dir, folder):
    root = str(data_dir / folder)
    con = duck(root)
    want = _factors([_months(*r) for r in con.execute("SELECT fecha_hecho, fecha_ingestion FROM thefts").fetchall()])
    hits = Counter((r[0], r[1].date().replace(day=1)) for r in con.execute(f"SELECT OBJECTID, fecha_hecho FROM ({POINT_IN_ZONE_SQL})").fetchall())
    got = nowcast.theft_nowcast(spark, root).collect()
    assert {(r.OBJECTID, r.month): r.n for r in got} == hits and len(got) == len(hits)
    for r in got:
        factor = want[r.month.year * 12 + r.month.month - 1]
        assert (r.factor, r.n_expected) == pytest.approx((factor, factor * r.n))
    by_month = [f for _, f in sorted({(r.month, r.factor) for r in got})]
    assert by_month[0] >= 1 and all(a <= b + 1e-12 for a, b in zip(by_month, by_month[1:]))


def test_factors_of_late_and_missing_stamps(spark):
    # Made-up incidents: late, missing, invalid and early record stamps.
    day = dt.datetime(2020, 1, 15)
    rows = [(day, "2020-01-20 00:00:00"), (day, "2020-03-01 00:00:00"), (day, "2020-02-31 00:00:00"), (day, None), (dt.datetime(2020, 2, 9), "2019-01-01 00:00:00"), (dt.datetime(2020, 3, 2), "")]
    df = spark.createDataFrame(rows, "fecha_hecho timestamp_ntz, fecha_ingestion string")
    got = {r.month % 12 + 1: r.factor for r in nowcast.completion_factors(nowcast.report_delays(df)).collect()}
    assert got == pytest.approx({1: 1.0, 2: 4 / 3, 3: 4 / 3})
    assert not nowcast.completion_factors(nowcast.report_delays(df.limit(0))).collect()
