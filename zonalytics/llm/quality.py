"""Quality rules: fixed limits on length and repetition, then a calibrated text classifier.

The classifier is a logistic regression on hashed word and character n-grams. It learns from
a bounded sample of labelled rows, its scores are calibrated on held-out rows of the sample,
and every text is scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonalytics.llm.arrays import ODD, Texts, grams, owners, slices, sums
from zonalytics.llm.linear import fit_calibration, fit_logistic, labelled_sample, sigmoid
from zonalytics.sources.tables import read_table

BITS = 16
MAX_LABELLED = 4000
KEEP_AT = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the elements by key within their text, and which are equal to the one before."""
    tagged = keys + owner.astype(np.uint64) * ODD
    order = np.argsort(tagged, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = tagged[order[1:]] == tagged[order[:-1]]
    return order, same


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text, and whether the fixed limits reject it."""
    texts.words()
    data, at, first = texts.data, texts.offsets, texts.first
    n_words = np.diff(first)

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(at[:-1][np.diff(at) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)
    with_word = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_owner = np.searchsorted(at, starts, side="right") - 1
    order, same = _repeats(texts.hashes(starts, ends), line_owner)
    dup_lines = np.bincount(line_owner[order[same]], minlength=len(texts))

    windows, window_first = grams(texts.word_hashes(), first, WINDOW)
    window_owner = owners(window_first)
    order, same = _repeats(windows, window_owner)
    twice = np.zeros(len(windows), bool)
    twice[order[same]] = True
    twice[order[:-1][same[1:]]] = True
    begin = np.flatnonzero(twice) + (first[:-1] - window_first[:-1])[window_owner[twice]]
    cover = np.bincount(begin, minlength=first[-1] + 1) - np.bincount(begin + WINDOW, minlength=first[-1] + 1)[: first[-1] + 1]
    repeated = sums(np.cumsum(cover)[: first[-1]] > 0, first)
    return {
        "n_words": n_words,
        "word_chars": sums(texts.inside & ((data & 0xC0) != 0x80), at),
        "n_symbols": sums(SYMBOLS[data], at),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "base_failed": (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words),
    }


def _features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed single words, word pairs and runs of four bytes, each with where the texts begin."""
    down = np.uint64(64 - BITS)
    words = texts.word_hashes()
    pairs, pair_first = grams(words, texts.first, 2)
    d = texts.data.astype(np.uint32)
    runs = np.zeros(len(d), np.uint32)
    if len(d) > 3:
        runs[:-3] = d[:-3] | (d[1:-2] << 8) | (d[2:-1] << 16) | (d[3:] << 24)
    runs *= np.uint32(0x9E3779B1)
    return [((words >> down).astype(np.int32), texts.first), ((pairs >> down).astype(np.int32), pair_first), ((runs >> np.uint32(32 - BITS)).astype(np.int32), texts.offsets)]


def _scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Sum over the three kinds of the mean weight of a text's features."""
    return sum(sums(weights[k][f], first) / np.maximum(np.diff(first), 1) for k, (f, first) in enumerate(_features(texts)))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    train, held_out, target = [], [], []
    seen = 0
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        texts.words()
        parts = []
        for k, (features, first) in enumerate(_features(texts)):
            key = (owners(first) << (BITS + 2)) | (k << BITS) | features
            key, count = np.unique(key, return_counts=True)
            parts.append((key, count / np.diff(first)[key >> (BITS + 2)]))
        key, value = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(key, kind="stable")
        key, value = key[order], value[order]
        count, held = np.bincount(key >> (BITS + 2), minlength=len(texts)), np.arange(seen, seen + len(texts)) % 4 == 3
        for rows, chosen in ((train, ~held), (held_out, held)):
            used = np.repeat(chosen, count)
            rows.append((np.concatenate([[0], np.cumsum(count[chosen])]), (key[used] & ((1 << BITS + 2) - 1)).astype(np.int32), value[used]))
        target.append(np.asarray(batch.column("label")))
        seen += len(texts)
    model = None
    y = np.concatenate(target) if target else np.zeros(0)
    if len(set(y)) > 1:
        held = np.arange(len(y)) % 4 == 3
        weights, bias = fit_logistic(train, y[~held], 3 << BITS)
        scores = np.concatenate([sums(weights[features] * values, first) for first, features, values in held_out]) + bias
        slope, shift = fit_calibration(scores, y[held])
        model = (slope * weights.reshape(3, -1)).astype(np.float32), slope * bias + shift
    yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED):
    """The calibrated classifier, or None if the labels don't show both classes.

    It learns from at most ``most`` labelled rows, in a single task.
    """
    fitted = labelled_sample(docs, labels, "quality", most).repartition(1).mapInArrow(_fit, "model binary").collect()
    return pickle.loads(fitted[0][0]) if fitted else None


def _judge(texts: Texts, model) -> dict[str, np.ndarray]:
    found = measure(texts)
    found["probability"] = np.ones(len(texts)) if model is None else sigmoid(_scores(texts, model[0]) + model[1])
    found["kept"] = ~found["base_failed"] & (found["probability"] >= KEEP_AT)
    return found


def judge_quality(docs: DataFrame, model) -> DataFrame:
    """Measures, probability of good quality and verdict for every document.

    A null text counts as empty and fails the length limit. Without a model, the fixed
    limits alone decide. Repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _judge(Texts(batch.column("text")), model)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, {MEASURES}, probability double, kept boolean")


def keep_good(docs: DataFrame, model) -> DataFrame:
    """The documents that pass, with all their columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_judge(Texts(batch.column("text")), model)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, root, "documents")
    return judge_quality(docs, fit_quality(docs, read_table(spark, root, "labels")))
