"""Hotspot scores and distribution distances against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonalytics.operators.distributions import distribution_distance, running_counts
from zonalytics.plans import drift, hotspots
from zonalytics.plans.incidents import POINT_IN_ZONE_SQL
from zonalytics.plans.models import model_rows
from zonalytics.schema import MODEL_FEATURES


def _gi(values, groups):
    """Gi* of each area from the textbook formula."""
    x = np.array(list(values.values()), float)
    n, mean, spread = len(x), x.mean(), x.std()
    scores = {}
    for area, group in groups.items():
        w = len(group)
        scores[area] = None if spread == 0 or w == n else (sum(values[k] for k in group) - w * mean) / (spread * math.sqrt((n * w - w * w) / (n - 1)))
    return scores


def test_scores_ignore_scale_and_need_differences(spark):
    values = [(k, month, n) for month, row in enumerate([[5, 0, 0, 1], [3, 3, 3, 3]]) for k, n in enumerate(row)]
    edges = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (2, 1), (2, 3)], "src long, dst long")
    df = spark.createDataFrame(values, "zone long, month int, n long")
    once, twice = ({(r.zone, r.month): r.gi for r in hotspots.getis_ord(x, edges, "zone", "month").collect()} for x in (df, df.withColumn("n", F.col("n") * 2)))
    assert all(once[k, 1] is None for k in range(4)) and once[2, 0] is None  # equal values; a group of all areas
    assert once[0, 0] == pytest.approx(twice[0, 0]) and once[0, 0] == pytest.approx(_gi({0: 5, 1: 0, 2: 0, 3: 1}, {0: {0, 1}})[0])


def test_running_counts_over_many_ranges(spark):
    rng = random.Random(1)
    rows = [(key, float(value), rng.randrange(1, 9)) for key in "ab" for value in rng.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "key string, value double, n long").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # or such few rows are one range
    try:
        got = running_counts(df, ["key"], "value").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for r in got:
        assert r.below == sum(n for key, value, n in rows if key == r.key and value < r.value)
        assert r.upto == r.below + r.n


def test_distance_of_distributions(spark):
    rng = random.Random(2)
    base = [rng.choice([rng.gauss(0, 1), 1.0]) for _ in range(300)]
    samples = {"same": base, "apart": [99.0, 98.0], "other": [rng.gauss(0.5, 2) for _ in range(40)], "below": [-50.0, *base]}
    baseline = spark.createDataFrame([(0, v) for v in base], "at int, value double").groupBy("at", "value").agg(F.count("*").alias("n"))
    df = spark.createDataFrame([(k, 0, v) for k, x in samples.items() for v in x], "key string, at int, value double")
    got = distribution_distance(df.groupBy("key", "at", "value").agg(F.count("*").alias("n")), baseline, ["key"], "at")
    for r in got.collect():
        x = np.array(samples[r.key])
        want = max(abs((x <= v).mean() - (np.array(base) <= v).mean()) for v in [*x, *base])
        assert r.distance == pytest.approx(want, abs=1e-12)
    assert {r.key for r in got.collect()} == set(samples)


def _number(text):
    text = text.strip(" ")
    digits = text[1:] if text[:1] in ("+", "-") else text
    whole, _, part = digits.partition(".")
    return float(text) if (whole + part).isascii() and (whole + part).isdigit() else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_drift_matches_plain_version(spark, data_dir, folder):
    root = str(data_dir / folder)
    base = np.array([r.features for r in model_rows(spark, root).collect()])
    groups = defaultdict(list)
    for r in set(spark.read.parquet(f"{root}/score_requests.parquet").collect()):
        if r.content_type == "text/csv" and r.body is not None and r.body.count(",") == 52:
            groups[r.endpoint, r.received_at.date().replace(day=1)].append([_number(x) for x in r.body.split(",")])
    got = drift.request_drift(spark, root).collect()
    assert len(got) == 53 * len(groups) and len({(r.endpoint, r.month, r.feature) for r in got}) == len(got)
    for r in got:
        k = MODEL_FEATURES.index(r.feature)
        values = [row[k] for row in groups[r.endpoint, r.month]]
        x, y = np.array([v for v in values if v is not None]), base[:, k]
        assert (r.n_requests, r.n_missing) == (len(values), len(values) - len(x))
        assert r.mean_baseline == pytest.approx(y.mean())
        if not len(x):
            assert r.mean_requests is None and r.distance is None
            continue
        assert r.mean_requests == pytest.approx(x.mean())
        every = np.union1d(x, y)
        shares = [np.searchsorted(np.sort(z), every, side="right") / len(z) for z in (x, y)]
        assert r.distance == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-12)
