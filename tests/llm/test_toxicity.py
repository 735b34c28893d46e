"""Toxicity: the label model on drawn votes, and the whole query on held-out labels."""

import numpy as np

from zonalytics.llm.toxicity import fit_toxicity, fit_votes, score_toxicity, toxicity_scores


def test_label_model_finds_rates_and_correlations():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.2
    rates = np.array([[0.6, 0.5, 0.4, 0.7], [0.02, 0.05, 0.01, 0.03]])
    votes = (rng.random((4000, 4)) < np.where(truth[:, None], rates[0], rates[1])).astype(float)
    votes = np.hstack([votes, votes[:, :1], votes[:, :1]])  # two voters copy the first
    posterior, found, evidence = fit_votes(votes, 0.2)
    fired = votes[:, :4].sum(axis=1)
    clear = fired != 1  # a lone vote is weak evidence, since abstaining voters say nothing
    assert ((posterior > 0.5) == truth)[clear].mean() > 0.97
    assert found[0].min() > 0.3 > 5 * found[1].max() / 3
    assert evidence[0] < 0.5 < evidence[1]


def test_held_out_accuracy(spark, data_dir):
    root = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").dropDuplicates(["doc_id"])
    rows = toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows) and hits >= 0.85 * sum(r.predicted for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (2, "a", 9), (None, "b " * 90_000, 9)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 0)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels) is None
    assert [r.score for r in score_toxicity(docs, None).collect()] == [0.0] * 4
    assert score_toxicity(docs.limit(0), None).count() == 0
