"""Masked pseudo-likelihood scores from a small bidirectional network, in numpy.

Every word is predicted from two words on each side, as if it were masked. The network adds up an embedding for
each of the four places and predicts first the word's frequency class, then the word within
the class, so that a prediction costs two short softmaxes. It learns in one pass over the
whole corpus: each task predicts every word of its own documents, and the tasks' parameters are averaged
by their number of words. A document's score is the sum of its words' log-probabilities.

The vocabulary grows with the root of the corpus. Rarer words share slots: the network predicts the
slot, and a word gets its part of the slot's probability by how often it occurs in the corpus.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.arrays import Lookup, Texts, owners, slices, stored
from zonalytics.sources.tables import read_table

PLACES = (-2, -1, 1, 2)
# With ``n`` words in the corpus, a word that occurs ``sqrt(n) / KNOWN`` times has weights of its own, so that at
# most ``KNOWN * sqrt(n)`` words have. Tasks hold the counts of words from ``sqrt(n) / COUNTED`` times on; the
# counts of all others are joined.
KNOWN = 20
COUNTED = 400
UNSEEN = 0.5  # the count of a word that the corpus lacks
DEPTH = 16
BATCH = 16384  # words between steps of the training
SCORED = 1 << 17  # words scored at a time
RATE = 2.0
MERGED_BYTES = 64 << 20
CACHED = 1 << 16  # outputs worked on at a time, so that they stay in the cache


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word hash occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            texts = Texts(batch.column("text"))
            texts.words()
            word, n = np.unique(texts.word_hashes().view(np.int64), return_counts=True)
            yield pa.record_batch({"word": word, "n": n})

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Network:
    """Embeddings by place and word, and output weights by class and by word, whose last row is the biases.

    There are ``size`` classes of ``size`` words. The last class is the slots that all rarer words share.
    """

    def __init__(self, counts: DataFrame):
        """``counts`` has every word hash of the corpus with its number ``n``."""
        self.counts = counts
        total = counts.agg(F.sum("n")).first()[0] or 0
        often = counts.where(F.col("n") * COUNTED >= math.sqrt(total)).toArrow()
        words, n = (np.asarray(often.column(k).combine_chunks()) for k in ("word", "n"))
        order = np.lexsort((words, -n))
        words, self.n = words[order], n[order].astype(float)
        self.lookup = Lookup(words.view(np.uint64))
        self.known = int((self.n * KNOWN >= math.sqrt(total)).sum())
        self.size = size = math.ceil((1 + math.sqrt(1 + 4 * self.known)) / 2) + 1
        self.edge = size * size  # stands for what lies beyond a document's ends
        slots = np.zeros(size)
        for row in counts.groupBy(F.pmod("word", F.lit(size)).alias("slot")).agg(F.sum("n").alias("n")).collect():
            slots[row.slot] = row.n
        slots -= np.bincount(words[: self.known] % size, self.n[: self.known], minlength=size)
        self.slot_logs = np.log(slots + 2 * UNSEEN)
        rng = np.random.default_rng(5)
        seen = np.concatenate([self.n[: self.known], np.zeros(size * (size - 1) - self.known), slots]) + 0.5
        classes = seen.reshape(size, size)
        # The biases alone give each word its share of the corpus.
        self.weights = {
            "embed": rng.normal(0, 0.3, (len(PLACES) * (self.edge + 1), DEPTH)).astype(np.float32),
            "by_class": np.zeros((DEPTH + 1, size), np.float32),
            "by_word": np.zeros((size, DEPTH + 1, size), np.float32),
        }
        self.weights["by_class"][DEPTH] = np.log(classes.sum(axis=1) / seen.sum())
        self.weights["by_word"][:, DEPTH] = np.log(classes / classes.sum(axis=1, keepdims=True))

    def __getstate__(self) -> dict:
        """What tasks need: all but the table of counts."""
        return {k: v for k, v in self.__dict__.items() if k != "counts"}

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each word, the logarithm of its share of that number, and which words' counts are to be joined.

        The share of those lacks their count.
        """
        row = self.lookup(hashes)
        rare = np.flatnonzero((row < 0) | (row >= self.known))
        slot = hashes[rare].view(np.int64) % self.size
        count = np.where(row[rare] < 0, 1.0, self.n[row[rare]] if len(self.n) else 1.0)
        share = np.zeros(len(row))
        share[rare] = np.log(count) - self.slot_logs[slot]
        open_ = row < 0
        row[rare] = self.size * (self.size - 1) + slot
        return row, share, open_

    def neighbours(self, texts: Texts, number: np.ndarray) -> np.ndarray:
        """The embedding rows of each word's neighbours, given all words' numbers."""
        at, text = np.arange(len(number)), owners(texts.first)
        begin, end = texts.first[text], texts.first[text + 1]
        padded = np.concatenate([[self.edge] * 2, number, [self.edge] * 2]).astype(np.int32)
        around = np.empty((len(at), len(PLACES)), np.int32)
        for k, place in enumerate(PLACES):
            inside = at + place >= begin if place < 0 else at + place < end
            around[:, k] = np.where(inside, padded[at + place + 2], self.edge) + k * (self.edge + 1)
        return around

    def run(self, word: np.ndarray, around: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each word; with a ``rate`` also one step down the gradient."""
        w, n, size = self.weights, len(word), self.size
        order = np.argsort((word // size).astype(np.uint16), kind="stable")
        word, around = word[order], around[order]
        group, inner = word // size, word % size
        embed = w["embed"]
        total = embed[around[:, 0]]
        for k in range(1, len(PLACES)):
            total += embed[around[:, k]]
        hidden = np.ones((n, DEPTH + 1), np.float32)  # the last column is for the biases
        hidden[:, :DEPTH] = np.tanh(total, out=total)
        scores, back = _softmax(hidden, w["by_class"][None], np.array([0, n]), group, rate, 1)
        ends = np.searchsorted(group, np.arange(size + 1))
        found, more = _softmax(hidden, w["by_word"], ends, inner, rate, 32)
        scores += found
        if rate:
            back += more
            back *= 1 - total**2
            flat = around.ravel()
            by_row = np.argsort(flat.astype(np.uint16), kind="stable")  # 16 bits at a time sort fastest
            by_row = by_row[np.argsort((flat[by_row] >> 16).astype(np.uint16), kind="stable")]
            begins = np.flatnonzero(np.diff(flat[by_row], prepend=-1))
            times = np.diff(np.append(begins, len(flat)))
            place = np.empty(len(flat), np.int64)
            place[by_row] = np.repeat(np.arange(len(begins)), times)
            place = place.reshape(n, -1).T.ravel()
            slope = np.empty((len(begins), DEPTH), np.float32)
            for k, column in enumerate(back.T.astype(float)):
                slope[:, k] = np.bincount(place, np.tile(column, len(PLACES)))
            # A row's mean gradient, damped for rows seen once or twice.
            embed[flat[by_row[begins]]] -= slope * (rate / (times + 4)).astype(np.float32)[:, None]
        out = np.empty(n, np.float32)
        out[order] = scores
        return out


def _softmax(hidden: np.ndarray, weights: np.ndarray, ends: np.ndarray, target: np.ndarray, rate: float, least: int) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each row's target; with a ``rate`` also the slope of its negative by the hidden values.

    Rows ``ends[c]:ends[c + 1]`` have the weights ``weights[c]``, which then take a step down their mean gradient,
    damped for fewer than ``least`` rows.
    """
    n, size = len(hidden), weights.shape[2]
    scores, ones = np.empty(n, np.float32), np.ones(size, np.float32)
    step = max(CACHED // size, 1)
    high = np.abs(weights).sum(axis=1).max() > 60  # hidden values are within -1 and 1
    out = np.empty((min(n, step), size), np.float32)
    back, slopes = (np.empty((n, DEPTH), np.float32), np.zeros_like(weights)) if rate else (None, None)
    for k in range(0, n, step):
        stop = min(k + step, n)
        x = out[: stop - k]
        bounds = [(c, max(ends[c], k), min(ends[c + 1], stop)) for c in range(np.searchsorted(ends, k, side="right") - 1, np.searchsorted(ends, stop))]
        parts = [(c, slice(begin, end), x[begin - k : end - k]) for c, begin, end in bounds if begin < end]
        for c, rows, part in parts:
            np.matmul(hidden[rows], weights[c], out=part)
        if high:
            np.minimum(x, 60, out=x)
        at = np.arange(0, x.size, size) + target[k:stop]
        found = x.ravel()[at]
        np.exp(x, out=x)
        total = x @ ones
        scores[k:stop] = found - np.log(total)
        if rate:
            x *= (1 / total)[:, None]
            x.ravel()[at] -= 1
            for c, rows, part in parts:
                np.matmul(part, weights[c, :DEPTH].T, out=back[rows])
                slopes[c] += hidden[rows].T @ part
    if rate:
        slopes *= (rate / np.maximum(np.diff(ends), least)).astype(np.float32)[:, None, None]
        weights -= slopes
    return scores, back


def _pack(weights: dict[str, np.ndarray], n: int) -> pa.RecordBatch:
    return pa.record_batch({"n": [n], "weights": pa.array([pickle.dumps(weights)], pa.binary())})


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of all parameters by number of words, holding two sets at a time."""
    total, mean = 0, None
    for row in (r for batch in batches for r in batch.to_pylist()):
        weights, total = pickle.loads(row["weights"]), total + row["n"]
        if mean is None:
            mean = weights
        else:
            for k in mean:
                mean[k] += (weights[k] - mean[k]) * np.float32(row["n"] / total)
    if mean is not None:
        yield _pack(mean, total)


def train_network(docs: DataFrame, rate: float = RATE) -> Network:
    """Count the words of all documents, then train on every one of them."""
    network = Network(stored(word_counts(docs), "word_counts"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            texts.words()
            word = network.number(texts.word_hashes())[0]
            around = network.neighbours(texts, word)
            order = np.random.default_rng(seen).permutation(len(word))
            for k in range(0, len(word), BATCH):
                network.run(word[order[k : k + BATCH]], around[order[k : k + BATCH]], rate)
            seen += len(word)
        if seen:
            yield _pack(network.weights, seen)

    models = stored(docs.select("text").mapInArrow(train, "n long, weights binary"), "networks")
    left = models.count()
    merged = min(max(MERGED_BYTES // sum(w.nbytes for w in network.weights.values()), 2), 64)
    while left > 1:
        left = -(-left // merged)
        models = models.repartition(left).mapInArrow(_average, "n long, weights binary")
    for row in models.collect():
        network.weights = pickle.loads(row.weights)
    return network


def score_texts(docs: DataFrame, network: Network) -> DataFrame:
    """Number of words, summed log-probability and its mean a word for each document.

    Null and empty texts have 0 words, a sum of 0 and no mean. Repeated rows each get a row. A word that
    the network's corpus lacks counts as half an occurrence in its slot.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            texts.words()
            hashes, first = texts.word_hashes(), texts.first
            word, share, open_ = network.number(hashes)
            around = network.neighbours(texts, word)
            for k in range(0, len(word), SCORED):
                share[k : k + SCORED] += network.run(word[k : k + SCORED], around[k : k + SCORED])
            score = np.bincount(owners(first), share, minlength=len(texts)).astype(float)
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(open_))[first], pa.int32()), pa.array(hashes[open_].view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(first)), pa.array(score), rare], ["doc_id", "n_words", "score", "rare"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, score double, rare array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "scores")
    counted = found.select("row", F.explode("rare").alias("word")).join(network.counts, "word", "left")
    rest = counted.groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(UNSEEN)))).alias("rest"))
    score = F.col("score") + F.coalesce("rest", F.lit(0.0))
    mean = F.when(F.col("n_words") > 0, score / F.col("n_words"))
    return found.join(rest, "row", "left").select("doc_id", "n_words", score.alias("log_likelihood"), mean.alias("per_word"))


def pseudo_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a network trained on all of them."""
    docs = read_table(spark, root, "documents")
    return score_texts(docs, train_network(docs))
