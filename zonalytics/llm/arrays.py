"""Texts as numpy arrays inside Spark tasks, and tables stored between steps of a job.

A batch of texts is one array of UTF-8 bytes with offsets, so that counting, hashing and
scoring run over millions of bytes per numpy call. White space is the six ASCII
characters; a word is a longest run of anything else.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from zonalytics.session import fresh_output

SLICE_BYTES = 1 << 20
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
POWERS = 1 << 18
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Letters, digits and every byte of other scripts; punctuation parts words.
IS_LETTER = np.array([k >= 0x80 or chr(k).isalnum() for k in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the cluster's shared storage and read it back."""
    path = fresh_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs that run inside send Python at most about ``size`` of rows at a time.

    Both Spark and Python hold a whole batch, which is much memory where rows are long.
    """
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * ODD
    h = (h ^ (h >> np.uint64(29))) * ODD2
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        inverse = pow(int(ODD), -1, 2**64)
        for k, base in enumerate((ODD, np.uint64(inverse))):
            steps = np.full(-(-(n - 1) // POWERS) * POWERS + 1, base)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets; empty ranges give 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


class Texts:
    """Some texts as bytes ``data``, of which text ``i`` is ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, at, data = column.buffers()
        at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
        self.offsets = at - at[0]
        if lower:
            self.data = LOWER[self.data]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, kind: np.ndarray = IS_WORD) -> None:
        """Find the words: ``starts``, ``ends``, and ``first[i]:first[i + 1]`` for text ``i``.

        ``kind`` says for each byte value whether it belongs to a word.
        """
        inside = kind[self.data]
        begins = np.diff(inside.view(np.int8), prepend=0) == 1
        stops = np.diff(inside.view(np.int8), append=0) == -1
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.inside, self.starts, self.ends = inside, np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        power, inverse = powers(len(self.data) + 1)
        if not hasattr(self, "_prefix"):
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[self.data] * power[:-1], out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)


class Lookup:
    """Finds the row of each hash in a list of distinct hashes; -1 for those it lacks."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        bits = min(24, max(10, len(hashes).bit_length() + 4))
        self.down = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[self.sorted >> self.down] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.full(len(hashes), -1, np.int64)
        some = np.flatnonzero(self.maybe[hashes >> self.down])
        if len(some) and len(self.sorted):
            at = np.minimum(np.searchsorted(self.sorted, hashes[some]), len(self.sorted) - 1)
            hit = self.sorted[at] == hashes[some]
            rows[some[hit]] = self.order[at[hit]]
        return rows


def grams(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``k`` successive words within a text, and where each text's grams begin."""
    counts = np.maximum(np.diff(first) - k + 1, 0)
    at = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=at[1:])
    where = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], counts)
    out = np.zeros(len(where), np.uint64)
    for j in range(k):
        out = out * ODD + hashes[where + j]
    return mix(out), at


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each element belongs to, given where the texts begin."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each has about ``size`` text bytes and at most ``rows`` rows.

    A longer text stands alone.
    """
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
        ends, start = np.cumsum(lengths), 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right")))
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop
