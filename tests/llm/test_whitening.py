"""Whitening against numpy on small tables, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from zonalytics.llm import whitening


def _expected(vectors, components=4):
    x = np.floor(np.array(vectors, float) * 256)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    order = np.argsort(-variances)[:components]
    white = (x - sums / n) @ directions[:, order] / np.sqrt(variances[order])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, variances[order] / variances.sum()


def _compare(got, vectors):
    n, deviation, white, explained = _expected(vectors)
    assert len(got) == len(vectors)
    ours = np.array([row["whitened"] for row in got])
    sign = np.sign((ours * white).sum(axis=0))
    assert np.abs(ours * sign - white).max() < 1e-9
    assert {row["n"] for row in got} == {n}
    assert [row["deviation"] for row in got] == deviation.tolist()
    assert np.allclose(got[0]["explained"], explained, rtol=1e-9)
    assert got[0]["identity_error"] < 1e-9


@pytest.fixture
def random_vectors():
    rng = np.random.default_rng(5)
    return np.round(rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6)) + 40, 3)


def test_equals_numpy_with_repeats_and_odd_rows(spark, random_vectors, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 42)  # seven rows a block
    vectors = [*random_vectors.tolist(), *([random_vectors[0].tolist()] * 30)]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(k, v, "text", 7) for k, v in enumerate([*vectors, *odd])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, hash_a int").repartition(5)
    _compare(whitening.whiten(df).orderBy("vec_id").collect(), vectors)


def test_short_vectors_have_zeros_beyond_their_end(spark, random_vectors):
    vectors = random_vectors.tolist()
    cut = [v[:5] if k % 7 == 0 else v for k, v in enumerate(vectors)]
    df = spark.createDataFrame(list(enumerate(cut)), "vec_id long, embedding array<double>")
    _compare(whitening.whiten(df).orderBy("vec_id").collect(), [v + [0.0] * (6 - len(v)) for v in cut])


def test_missing_keys_and_huge_entries(spark):
    rows = [(None, [1.0, 0.0]), (None, [0.0, 1.5]), (3, [1e30, 0.0]), (3, [2.0, 3.0])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(str(row["vec_id"]) for row in got) == ["3", "3", "None", "None"]
    assert all(row["n"] == 4 for row in got)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_without_variance_there_are_no_components(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten(df).count() == 0


def test_fewer_dimensions_than_components(spark):
    rows = [(k, [float(k), float(k % 3)]) for k in range(9)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {len(row["whitened"]) for row in got} == {2}


def test_table_of_embeddings(spark, small_root):
    got = whitening.whitened_embeddings(spark, small_root).collect()
    assert len(got) == 4 * spark.read.parquet(f"{small_root}/embeddings.parquet").count()
    assert {row["component"] for row in got} == {1, 2, 3, 4}
    assert got[0]["identity_error"] < 1e-4
