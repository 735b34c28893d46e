"""Find benchmark items inside training documents.

The items form a BM25 inverted index whose postings are grouped into blocks of items, with
the largest impact of a term in each block. Every passage of every document is a query: sums
of block maxima skip all blocks that can't reach the threshold, and the rest is scored item
by item. What reaches it is verified: a stretch of the passage in proportion to the item's own
length must reach the threshold too, and hold the words of both the question and the answer, in order.

Items of like length share an index, whose passages fit them. How rare a word is and how long an
item is on average are counted over all items, so that no item's score depends on the others in its index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.arrays import IS_LETTER, Lookup, Texts, owners, slices, stored
from zonalytics.sources.tables import read_table

K1, B = 1.2, 0.75
ITEM_BLOCK = 8
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
INDEX_BYTES = 4 << 20
LEAKS = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"
SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n+")


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = Texts(pa.array(texts, pa.string()), lower=True)
    found.words(IS_LETTER)
    return found.word_hashes(), found.first


class Statistics(NamedTuple):
    """Number and mean length of all items, and how many items hold each word (by ascending hash)."""

    items: int
    length: float
    words: np.ndarray
    held_by: np.ndarray


def _length_class(n_words: int) -> int:
    """1 for items of up to 3 words, 2 up to 15, 3 up to 63 and so on."""
    return (n_words.bit_length() + 1) // 2


class Index:
    """Items of one length class by their terms. Scores are shares of the score an item gets from its own text."""

    def __init__(self, items: list[tuple[int, str]], length_class: int, known: Statistics):
        words, first = _word_hashes([text for _, text in items])
        full = np.flatnonzero(np.diff(first))
        full = full[np.argsort(np.diff(first)[full], kind="stable")]  # like lengths share a block
        self.ids = np.array([items[k][0] for k in full], np.int64)
        self.parts = []
        for k in full:
            sentences = [x for x in SENTENCE_END.split(items[k][1]) if x.strip()]
            split = len(_word_hashes([" ".join(sentences[:-1])])[0])
            own = words[first[k] : first[k + 1]]
            self.parts.append((own[:split], own[split:]) if split else (own, own[:0]))
        size = np.array([sum(map(len, p)) for p in self.parts], float)
        self.span = 2 * 4**length_class
        terms, term = np.unique(np.concatenate([np.concatenate(p) for p in self.parts] or [np.zeros(0, np.uint64)]), return_inverse=True)
        item = np.repeat(np.arange(len(full)), size.astype(int))
        key, count = np.unique(term * max(len(full), 1) + item, return_counts=True)
        self.term, self.item = key // max(len(full), 1), key % max(len(full), 1)
        df = known.held_by[np.searchsorted(known.words, terms)]
        rarity = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
        impact = rarity[self.term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[self.item] / known.length))
        self.impact = impact / np.bincount(self.item, impact, minlength=len(full))[self.item] if len(key) else impact
        order = np.argsort(self.item, kind="stable")
        ends = np.cumsum(np.bincount(self.item, minlength=len(full)))[:-1]
        self.own = list(zip(np.split(terms[self.term[order]], ends), np.split(self.impact[order], ends)))
        self.postings = np.searchsorted(self.term, np.arange(len(terms) + 1))
        self.block_max = np.zeros((len(terms), -(-max(len(full), 1) // ITEM_BLOCK)), np.float32)
        np.maximum.at(self.block_max, (self.term, self.item // ITEM_BLOCK), self.impact)
        self.lookup = Lookup(terms)

    def search(self, texts: Texts, words: np.ndarray, min_score: float) -> Iterator[tuple[int, int, int, float]]:
        """Text, first word, item and score of each passage and item that reach ``min_score``.

        A passage is two neighbouring stretches, each twice as long as the longest item of the length
        class, so that any copy of an item lies whole in one passage, even with as many words put in.
        """
        first, span = texts.first, self.span
        term = self.lookup(words)
        at = np.flatnonzero(term >= 0)
        text = owners(first)[at]
        stretches = np.diff(first) // span + 2  # an empty one ends each text
        base = np.cumsum(stretches) - stretches
        stretch = base[text] + (at - first[text]) // span
        pairs = np.unique(stretch * len(self.block_max) + term[at])
        stretch, term = pairs // len(self.block_max), pairs % len(self.block_max)
        total = int(stretches.sum())
        reach = np.zeros((total, self.block_max.shape[1]), bool)
        for k in range(self.block_max.shape[1]):
            bound = np.bincount(stretch, self.block_max[term, k], minlength=total)
            reach[:-1, k] = bound[:-1] + bound[1:] >= min_score - 1e-4
        text_of = np.repeat(np.arange(len(texts)), stretches)
        begin = np.searchsorted(stretch, np.arange(total + 1))
        for p in np.flatnonzero(reach.any(axis=1)):
            terms = np.unique(term[begin[p] : begin[p + 2] if p + 2 <= total else begin[p + 1]])
            sizes = self.postings[terms + 1] - self.postings[terms]
            rows = np.repeat(self.postings[terms + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            rows = rows[reach[p, self.item[rows] // ITEM_BLOCK]]
            scores = np.bincount(self.item[rows], self.impact[rows], minlength=len(self.ids))
            for item in np.flatnonzero(scores >= min_score):
                yield int(text_of[p]), int(first[text_of[p]] + (p - base[text_of[p]]) * span), int(item), float(scores[item])


    def verify(self, item: int, passage: np.ndarray, min_score: float, min_overlap: float) -> Iterator[tuple[float, float, float, int]]:
        """Score, overlaps and begin of each stretch of the passage that holds the item.

        A stretch is three times as long as the item, so that a copy with as many words put in still fits.
        """
        size, (terms, impact) = sum(map(len, self.parts[item])), self.own[item]
        for start in range(0, max(len(passage) - 2 * size, 1), size):
            stretch = passage[start : start + 3 * size]
            score = float(impact[np.isin(terms, stretch)].sum())
            if score >= min_score:
                question, answer = (ordered_overlap(part, stretch.tolist()) for part in self.parts[item])
                if min(question, answer) >= min_overlap:
                    yield score, question, answer, start


def ordered_overlap(wanted: np.ndarray, passage: list[int]) -> float:
    """Share of ``wanted`` that the passage holds in the same order (longest common subsequence)."""
    if not len(wanted):
        return 1.0
    places: dict[int, int] = {}
    for k, word in enumerate(wanted.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(wanted)) - 1
    open_ = full
    for word in passage:
        hit = open_ & places.get(word, 0)
        open_ = ((open_ + hit) | (open_ - hit)) & full
    return 1 - open_.bit_count() / len(wanted)


def _leaks(batch: pa.RecordBatch, indexes: list[Index], min_score: float, min_overlap: float) -> list[tuple]:
    """Text, item id and best stretch for each leaking text and item of a batch."""
    texts, leaks = Texts(batch.column("text"), lower=True), []
    texts.words(IS_LETTER)
    words = texts.word_hashes()
    for index in indexes:
        best: dict[tuple[int, int], tuple] = {}
        for text, at, item, _ in index.search(texts, words, min_score):
            passage = words[at : min(at + 2 * index.span, texts.first[text + 1])]
            for score, question, answer, start in index.verify(item, passage, min_score, min_overlap):
                found = (score, question, answer, at + start - int(texts.first[text]))
                best[text, item] = max(best.get((text, item), found), found)
        leaks += [(text, int(index.ids[item]), at, *found) for (text, item), (*found, at) in best.items()]
    return leaks


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the number of words and the distinct word hashes of each text."""
    for batch in slices(batches):
        texts = Texts(batch.column("text"), lower=True)
        texts.words(IS_LETTER)
        hashes = texts.word_hashes().view(np.int64)
        words = pa.array([np.unique(hashes[a:b]) for a, b in pairwise(texts.first)], pa.list_(pa.int64()))
        yield pa.record_batch([*batch.columns, pa.array(np.diff(texts.first)), words], [*batch.schema.names, "n_words", "words"])


def _indexes(items: DataFrame) -> list[list[Index]]:
    """Indexes over all items, in groups that are each small enough to go to every task.

    Items without an id or words are left out; repeated rows count once.
    """
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    rows = stored(rows.mapInArrow(_with_words, "item_id long, text string, n_words long, words array<long>").where("n_words > 0"), "items")
    n, length = rows.agg(F.count("*"), F.avg("n_words")).first()
    counts = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).toArrow()
    words, held_by = np.asarray(counts["word"].combine_chunks()).view(np.uint64), np.asarray(counts["n"].combine_chunks())
    order = np.argsort(words)
    known = Statistics(n, length or 1.0, words[order], held_by[order])
    groups: list[dict[int, list]] = [{}]
    held = 0
    for row in rows.select("item_id", "text", "n_words").orderBy("item_id", "text").toLocalIterator():
        if held > INDEX_BYTES:
            groups, held = [*groups, {}], 0
        groups[-1].setdefault(_length_class(row.n_words), []).append((row.item_id, row.text))
        held += len(row.text)
    return [[Index(part, k, known) for k, part in sorted(group.items())] for group in groups]


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """One row for each document and benchmark item that it holds, with the best stretch of
    its text.

    ``score`` is the BM25 score as a share of the item's score for its own text. The last
    sentence of an item is its answer; an item of one sentence is all question (its answer
    overlap is 1). Null and empty texts hold nothing. Repeated documents each get their rows.
    """

    def run_with(indexes: list[Index]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                ids = batch.column("doc_id")
                rows = [(ids[text].as_py(), *leak) for text, *leak in _leaks(batch, indexes, min_score, min_overlap)]
                kinds = [pa.int64()] * 3 + [pa.float64()] * 3
                yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], [x.split()[0] for x in LEAKS.split(", ")])

        return run

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return reduce(DataFrame.unionAll, [texts.mapInArrow(run_with(group), LEAKS) for group in _indexes(items)])


def drop_leaking(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns as they are."""

    def run_with(indexes: list[Index]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[text for text, *_ in _leaks(batch, indexes, min_score, min_overlap)]] = False
                yield batch.filter(pa.array(keep))

        return run

    return reduce(lambda df, group: df.mapInArrow(run_with(group), docs.schema), _indexes(items), docs)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
