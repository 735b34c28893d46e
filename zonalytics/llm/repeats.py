"""Remove long byte strings that occur more than once in a corpus.

Equal strings must meet before they can be compared. Each window of ``length`` bytes is filed
under its anchor, the smallest hash of the short strings inside it, so equal windows share an
anchor. Neighbouring windows with one anchor travel together as a strip. Copies of a strip are
counted; strips that share an anchor but differ meet in one index, built chunk by chunk:

* the strips' suffixes are sorted, which gives the Burrows-Wheeler transform and its runs;
* the match length of a suffix with its neighbours is measured at the ends of runs only;
* streaming over the text, every other match length is one less than that of the byte before.

A window whose match length reaches ``length`` occurs elsewhere, and its bytes are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.arrays import BYTE_VALUES, ODD, Texts, slices, stored
from zonalytics.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
INDEX_BYTES = 1 << 20
MOST_STRIPS = 20_000
KEY_BYTES = 7  # nine bits each


def short_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (a power of two) from each place on."""
    hashes, step = BYTE_VALUES[data], 1
    while step < size:
        joined = hashes[:-step] * ODD
        joined += hashes[step:]
        joined ^= joined >> np.uint64(31)
        hashes, step = joined, 2 * step
    return hashes


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first byte and number of windows of each strip.

    All windows of a strip hold their anchor in one place, so there are at most
    ``length - ANCHOR + 1``.
    """
    data, at = texts.data, texts.offsets
    width = length - ANCHOR + 1
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = least = short_hashes(data, ANCHOR)
    step = 1
    while 2 * step <= width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if step < width:
        least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
    long = np.diff(at) >= length
    begins, ends = at[:-1][long], at[1:][long] - length + 1  # of the places where a window begins
    new = np.ones(len(least), bool)
    # A window that begins with its anchor is the last to hold it there. So the equal windows
    # of a text that repeats itself fall into different strips.
    new[1:] = (least[1:] != least[:-1]) | (least[:-1] == hashes[: len(least) - 1])
    new[begins] = True
    new[ends[ends < len(new)]] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(begins, starts, side="right") - 1
    valid = (text >= 0) & (starts < ends[text]) if len(begins) else np.zeros(len(starts), bool)
    sizes = np.diff(np.append(starts, len(new)))[valid]
    starts = starts[valid]
    return least[starts], starts, sizes


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``text`` ordered by their next ``depth`` symbols, and each place's packed key.

    Prefix doubling: ranks by some symbols give ranks by twice as many. Only places that
    still tie are sorted again. A place's rank is where its ties begin in the order.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(KEY_BYTES, text.dtype)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(KEY_BYTES):
        key = (key << np.uint64(9)) | padded[k : k + n]
    order = np.argsort(key)
    slots = np.arange(n)
    ranked = key[order]
    start = np.maximum.accumulate(np.where(np.diff(ranked, prepend=~ranked[:1]) != 0, slots, 0))
    rank = np.zeros(n + 1, np.int64)
    rank[order] = start + 1
    size = KEY_BYTES
    while size < depth:
        of = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = of[1:] == of[:-1]
        tied[:-1] |= tied[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            break
        places = order[slots]
        pair = of[slots] * (n + 2) + rank[np.minimum(places + size, n)]
        by = np.argsort(pair)
        places, pair = places[by], pair[by]
        order[slots] = places
        first = np.maximum.accumulate(np.where(np.diff(pair, prepend=-1) != 0, np.arange(len(pair)), 0))
        rank[places] = slots[first] + 1
        size *= 2
    return order, key


def _match(key: np.ndarray, x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``x`` and ``y``, up to about ``most``."""
    length, open_ = np.zeros(len(x), np.int64), np.arange(len(x))
    padded = np.concatenate([key, np.zeros(most + 2 * KEY_BYTES, np.uint64)])
    for done in range(0, most, KEY_BYTES):
        differ = padded[x[open_] + done] ^ padded[y[open_] + done]
        stop = differ != 0
        same = sum((differ[stop] >> np.uint64(9 * k)) == 0 for k in range(1, KEY_BYTES))
        length[open_[stop]] = done + same
        open_ = open_[~stop]
        if not len(open_):
            return length
    length[open_] = most
    return length


def repeated_windows(strips: list[np.ndarray], length: int) -> np.ndarray:
    """For each byte of the joined strips, whether its window also begins elsewhere in them."""
    sizes = np.array([len(s) for s in strips])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()), np.uint16)  # 0 ends each strip
    inside = np.ones(len(text), bool)
    inside[begins + sizes] = False
    text[inside] = np.concatenate(strips).astype(np.uint16) + 1
    most = int(sizes.max())
    order, key = sort_suffixes(text, most)

    before = np.concatenate([[0], text[:-1]])[order]  # the Burrows-Wheeler transform
    first = np.zeros(len(text), bool)
    first[begins] = True
    first = first[order]
    run = np.ones(len(text), bool)
    run[1:] = (before[1:] != before[:-1]) | first[1:] | first[:-1]

    marks = np.zeros(len(text) + 1, np.int64)
    np.add.at(marks, begins, 1)
    np.add.at(marks, begins + np.maximum(sizes - length + 1, 0), -1)
    starts = np.cumsum(marks[:-1]) > 0  # places with a whole window
    ends = np.flatnonzero(run[1:]) + 1
    upper, lower = order[ends - 1], order[ends]
    wanted = starts[upper] | starts[lower]
    upper, lower = upper[wanted], lower[wanted]
    common = _match(key, upper, lower, most)
    reach = np.zeros(len(text), np.int64)
    np.maximum.at(reach, upper, common)
    np.maximum.at(reach, lower, common)
    # Stream along each strip: a place reaches at least as far as the place before it.
    place = np.arange(len(text))
    strip = np.repeat(np.arange(len(strips)), sizes + 1) * (4 * len(text) + 4 * most)
    reach = np.maximum.accumulate(reach + place + strip) - place - strip
    return ((reach >= length) & starts)[inside]


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of true values."""
    edges = np.diff(flags.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges ``first`` to ``last`` (exclusive) of repeated windows, by ``doc`` and ``check``.

    ``docs`` has these two columns and ``text``. Ranges of one document may overlap.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            anchor, at, n = anchors(texts, length)
            text = np.searchsorted(texts.offsets, at, side="right") - 1
            strip = texts.hashes(at, at + n + length - 1)
            columns = [pa.array(anchor.view(np.int64)), pa.array(strip.view(np.int64)), *(batch.column(c).take(pa.array(text)) for c in ("doc", "check")), pa.array((at - texts.offsets[text]).astype(np.int32)), pa.array(n.astype(np.int16))]
            yield pa.record_batch(columns, ["anchor", "strip", "doc", "check", "at", "n"])

    strips = stored(docs.mapInArrow(file, "anchor long, strip long, doc long, check int, at int, n short"), "strips")
    common = stored(strips.groupBy("anchor").count().where("count > 1").select("anchor"), "common_anchors")
    strips = stored(strips.join(common, "anchor"), "common_strips")
    copies = strips.groupBy("anchor", "strip", "n").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "check", "at")).alias("lead"))
    copies = stored(copies, "distinct_strips")
    again = stored(copies.where("copies > 1").select("anchor", "strip", "n"), "copied_strips")
    last = (F.col("at") + F.col("n") + (length - 1)).alias("last")
    whole = strips.join(again, ["anchor", "strip", "n"]).select("doc", "check", F.col("at").alias("first"), last)

    # Strips that differ under one anchor, with their text from the first document that has them.
    mixed = stored(copies.groupBy("anchor").count().where("count > 1"), "mixed_anchors")
    lent = copies.join(mixed, "anchor").select("lead.*", "anchor", "n", "copies", "count")
    lent = lent.groupBy("doc", "check").agg(F.collect_list(F.struct("anchor", "at", "n", "copies", "count")).alias("lent"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, rows = Texts(batch.column("text")), batch.select(["doc", "check", "lent"]).to_pylist()
            found = [(r["doc"], r["check"], *s.values(), data.data[b + s["at"] : b + s["at"] + s["n"] + length - 1].tobytes()) for r, b in zip(rows, data.offsets) for s in r["lent"]]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int16(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], ["doc", "check", "anchor", "at", "n", "copies", "count", "bytes"])

    schema = "doc long, check int, anchor long, at int, n short, copies long, count long, bytes binary"
    pieces = stored(docs.join(lent, ["doc", "check"]).select("doc", "check", "lent", "text").mapInArrow(cut, schema), "strip_texts")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def close() -> pa.RecordBatch:
            flags = repeated_windows([np.frombuffer(r["bytes"], np.uint8) for r in held], length)
            found, at = [], 0
            for r in held:
                if r["copies"] == 1:
                    found += [(r["doc"], r["check"], r["at"] + a, r["at"] + b + length - 1) for a, b in zip(*_spans(flags[at : at + len(r["bytes"])]))]
                at += len(r["bytes"])
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            return pa.record_batch([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], ["doc", "check", "first", "last"])

        for row in (r for batch in batches for r in batch.to_pylist()):
            if size >= INDEX_BYTES and row["anchor"] != held[-1]["anchor"]:
                yield close()
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
        if held:
            yield close()

    ranges = "doc long, check int, first int, last int"
    usual = pieces.where(F.col("count") <= MOST_STRIPS).repartition("anchor").sortWithinPartitions("anchor")
    indexed = usual.mapInArrow(index, ranges)

    # An anchor with too many different strips for one index: compare its windows one by one.
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes", rows=2000):
            texts, n = Texts(batch.column("bytes")), np.asarray(batch.column("n")).astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = texts.offsets[row] + step
            names = [texts.hashes(a, b).view(np.int64) for a, b in ((start, start + length), (start, start + length // 2))]
            own = [batch.column(c).take(pa.array(row)) for c in ("doc", "check")]
            first = pa.array((np.asarray(batch.column("at"))[row] + step).astype(np.int32))
            yield pa.record_batch([*map(pa.array, names), *own, first], ["whole", "half", "doc", "check", "first"])

    crowded = pieces.where(F.col("count") > MOST_STRIPS)
    if not crowded.isEmpty():
        single = stored(crowded.mapInArrow(windows, "whole long, half long, doc long, check int, first int"), "windows")
        twice = stored(single.groupBy("whole", "half").count().where("count > 1").drop("count"), "repeated_windows")
        found = single.join(twice, ["whole", "half"]).select("doc", "check", "first", (F.col("first") + length).alias("last"))
        indexed = indexed.unionByName(found)
    return whole.unionByName(indexed)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that also begins elsewhere.

    Returns ``doc_id``, the text's size ``n_bytes``, the removed ``spans`` and the bytes
    ``kept``, which may be cut inside a character. Strings are judged on the input; they don't
    cross documents; both of two overlapping occurrences count. A null text is empty.
    Repeated rows each get a row, and repeat each other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.hash("text").alias("check"), "text")
    ranges = find_repeats(keyed.drop("doc_id"), length).groupBy("doc", "check").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, kept, spans = Texts(batch.column("text")), [], []
            for k, found in enumerate(batch.column("ranges")):
                data = texts.data[texts.offsets[k] : texts.offsets[k + 1]]
                if found.is_valid:
                    first, last = (np.asarray(found.values.field(c)) for c in ("first", "last"))
                    gone = np.cumsum(np.bincount(first, minlength=len(data) + 1) - np.bincount(last, minlength=len(data) + 1))[:-1] > 0
                    spans.append([{"first": a, "last": b} for a, b in zip(*_spans(gone))])
                    data = data[~gone]
                else:
                    spans.append([])
                kept.append(data.tobytes())
            span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    joined = keyed.join(ranges, ["doc", "check"], "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<first: long, last: long>>, kept binary")


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated strings leaves of each document."""
    left = remove_repeats(read_table(spark, root, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return left.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
