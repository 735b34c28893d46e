"""Toxicity scores learned by weak supervision.

Many small voters each look for one word, or for words with one beginning. A generative model
of their votes estimates how often each voter fires on toxic and on clean texts, and how
strongly voters fire together for other reasons than toxicity; correlated voters share their
weight. Labels only choose the voters; their accuracy is learned from unlabelled texts too. The
posterior labels then train a linear classifier, which scores every text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.arrays import IS_LETTER, Lookup, Texts, owners, slices
from zonalytics.llm.linear import fit_calibration, fit_logistic, labelled_sample, sigmoid
from zonalytics.sources.tables import read_table

MAX_LABELLED = 6000
MAX_UNLABELLED = 6000
PREFIXES = (4, 5, 6, 7, 8)
MIN_SURPRISE = 12.0
MIN_PRECISION = 0.6
CORRELATED = 0.4
TOXIC_AT = 0.3
FOLDS, HELD_FOLD = 4, 2


def _cues(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, and the text of each."""
    texts.words(IS_LETTER)
    text = owners(texts.first)
    cut = [(texts.ends - texts.starts >= 0, texts.ends)]
    cut += [(texts.ends - texts.starts >= n, texts.starts + n) for n in PREFIXES]
    hashes = [texts.hashes(texts.starts[long], ends[long]) ^ np.uint64(k) for k, (long, ends) in enumerate(cut)]
    return np.concatenate(hashes), np.concatenate([text[long] for long, _ in cut])


def fit_votes(votes: np.ndarray, prior: float, steps: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation-maximisation for voters that fire (1) or abstain (0), one column each.

    An abstaining voter says nothing, since most cues belong to one language or topic; that no
    voter at all fires counts as one vote for clean. Returns the posterior of toxicity for each row, each voter's firing rate on toxic and on
    clean texts, and its share of independent evidence: 1 over its summed correlations with
    all voters within the two classes. It starts from texts on which any voter fires.
    """
    posterior = np.where(votes.any(axis=1), 0.9, 0.05)
    silent = ~votes.any(axis=1)
    for _ in range(steps):
        both = np.stack([posterior, 1 - posterior])
        rates = (both @ votes + 0.1) / (both.sum(axis=1, keepdims=True) + 1)
        expected = posterior[:, None] * rates[0] + (1 - posterior)[:, None] * rates[1]
        rest = votes - expected
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        evidence = 1 / np.where(together > CORRELATED, together, 0).sum(axis=0)
        gain = evidence * np.log(rates[0] / rates[1])
        quiet = (both @ silent + 0.1) / (both.sum(axis=1) + 1)
        posterior = sigmoid(votes @ gain + silent * np.log(quiet[0] / quiet[1]) + np.log(prior / (1 - prior)))
    return posterior, rates, evidence


def _distinct_votes(cue: np.ndarray, row: np.ndarray, size: int, n: int) -> np.ndarray:
    """Votes of ``size`` cues on ``n`` texts, one column for all cues that fire on the same texts.

    Such cues, like a word and its own beginnings, are copies of one vote.
    """
    marks = np.random.default_rng(0).integers(0, 2**63, n, dtype=np.uint64)
    sums = np.zeros(size, np.uint64)
    np.add.at(sums, cue, marks[row])
    _, first, voter = np.unique(sums, return_index=True, return_inverse=True)
    votes = np.zeros((n, len(first)), np.float32)
    votes[row, voter[cue]] = 1
    return votes


def _entropy_part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cues, rows, labels, n = [], [], [], 0
    for batch in slices(batches):
        hashes, text = _cues(Texts(batch.column("text"), lower=True))
        pairs = np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1)
        cues.append(pairs[1])
        rows.append(pairs[0].astype(np.int64) + n)
        labels.append(np.asarray(batch.column("label")))
        n += batch.num_rows
    model, y = None, np.concatenate(labels) if labels else np.zeros(0)
    known = ~np.isnan(y)
    if 0 < y[known].sum() < known.sum():
        names, cue = np.unique(np.concatenate(cues), return_inverse=True)
        row = np.concatenate(rows)
        told = known[row]
        support = np.bincount(cue[told], minlength=len(names))
        toxic = np.bincount(cue[told], y[row[told]], minlength=len(names))
        clean = support - toxic
        rate = y[known].mean()
        # Twice the log-likelihood ratio of a cue's own toxic share against the overall share.
        surprise = 2 * (_entropy_part(toxic, support * rate) + _entropy_part(clean, support * (1 - rate)))
        strong = np.flatnonzero(surprise >= MIN_SURPRISE)
        chosen = strong[toxic[strong] >= MIN_PRECISION * support[strong]]
        column = np.full(len(names), -1)
        column[chosen] = np.arange(len(chosen))
        fired = column[cue] >= 0
        if len(chosen):
            votes = _distinct_votes(column[cue[fired]], row[fired], len(chosen), len(y))
            posterior, _, _ = fit_votes(votes, float(np.clip(rate, 0.01, 0.5)))
        else:
            posterior = np.where(known, y, rate)

        column[:] = -1
        column[strong] = np.arange(len(strong))
        used = column[cue] >= 0
        order = np.argsort(row[used], kind="stable")
        count = np.bincount(row[used], minlength=len(y))
        features, values = column[cue[used]][order], np.ones(len(order))
        weights, bias = fit_logistic([(np.concatenate([[0], np.cumsum(count)]), features, values)], posterior, len(strong), penalty=1e-3, rate=0.03)
        scores = np.bincount(np.repeat(np.arange(len(y)), count), weights[features], minlength=len(y)) + bias
        slope, shift = fit_calibration(scores[known], y[known])
        model = names[strong], slope * weights, slope * bias + shift
    yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED, unlabelled: int = MAX_UNLABELLED):
    """The classifier, or None if the labels don't show both classes.

    It learns in a single task from at most ``most`` labelled documents, whose labels choose the
    voters and calibrate the scores, and from ``unlabelled`` further ones of ``docs``, which
    only the voters judge. Both are those with the lowest id hashes.
    """
    told = labelled_sample(docs, labels, "toxic", most)
    ids = docs.select(F.col("doc_id").alias("_id")).join(labels.select(F.col("doc_id").alias("_id")), "_id", "left_anti").dropna().distinct()
    untold = labelled_sample(docs, ids.select(F.col("_id").alias("doc_id"), F.lit(0).alias("toxic")), "toxic", unlabelled)
    rows = told.unionByName(untold.withColumn("label", F.lit(float("nan"))))
    fitted = rows.repartition(1).mapInArrow(_fit, "model binary").collect()
    return pickle.loads(fitted[0][0]) if fitted else None


def score_toxicity(docs: DataFrame, model) -> DataFrame:
    """A score from 0 to 1 for each document; null and empty texts get that of a text without cues.

    Without a model every score is 0. Repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model[0]) if model else None
        for batch in slices(batches):
            scores = np.zeros(batch.num_rows)
            if model:
                hashes, text = _cues(Texts(batch.column("text"), lower=True))
                feature = lookup(hashes)
                hit = feature >= 0
                pairs = np.unique(text[hit] * len(model[0]) + feature[hit])
                scores = sigmoid(np.bincount(pairs // len(model[0]), model[1][pairs % len(model[0])], minlength=batch.num_rows) + model[2])
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def in_held_fold(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_FOLD, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction of every document; one fold of labels stays unseen."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels")
    seen = docs.where(~in_held_fold(docs["doc_id"]))
    scored = score_toxicity(docs, fit_toxicity(seen, labels.where(~in_held_fold(labels["doc_id"]))))
    return scored.select("doc_id", in_held_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))
