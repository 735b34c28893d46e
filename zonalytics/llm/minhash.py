"""Groups of near-duplicate documents by SuperMinHash signatures.

A signature has ``SLOTS`` values. Each shingle of a document deals its random numbers to the
slots in an order of its own, one number of each rank, and a slot keeps the smallest. Since no
rank repeats within a shingle, signatures estimate similarity with less spread than independent
hashes do, and a document is done as soon as no later rank can lower a slot.

Slots are joined in bands; sets that agree on a whole band share a bucket. At 85 % similarity a
pair misses all 36 buckets less than once in a million. Every set of a bucket is compared in
full with the bucket's leader, and union-find joins the links.

Sets of one bucket may be similar to each other though not to their leader. They then differ
from the leader in mostly the same shingles, so they are found by these differences, the rarest
first, without comparing all pairs of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.llm.arrays import ODD, ODD2, Texts, mix, owners, slices, stored
from zonalytics.llm.similarity import connected, fingerprint, shingle_sets
from zonalytics.sources.tables import read_table

SHINGLE = 3
PERCENT = 85
BAND = 7
BANDS = 36
SLOTS = BAND * BANDS
ELEMENTS = 50_000
ROWS = 500
_RANK = np.uint64(56)
_EMPTY = np.uint64(2**64 - 1)


def signatures(hashes: np.ndarray, at: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The signature of each set ``hashes[at[i]:at[i + 1]]``; empty sets keep the largest number.

    A value's top byte is its rank, so that ranks come before the random numbers within them.
    """
    result = np.full((len(at) - 1, slots), _EMPTY)
    flat, owner = result.ravel(), owners(at)
    salts = ODD * np.arange(1, slots + 1, dtype=np.uint64)
    for start in range(0, len(hashes), ELEMENTS):
        h, of = hashes[start : start + ELEMENTS], owner[start : start + ELEMENTS]
        order = np.tile(np.arange(slots, dtype=np.uint8), (len(h), 1))
        row = np.arange(len(h))
        for rank in range(slots):
            random = mix(h + salts[rank])
            # One more step of a random permutation for each shingle: the slot of this rank.
            swap = rank + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
            slot = order[row, swap].astype(np.int64)
            order[row, swap] = order[row, rank]
            np.minimum.at(flat, of * slots + slot, (np.uint64(rank) << _RANK) | (random >> np.uint64(8)))
            first = of[np.flatnonzero(np.diff(of, prepend=-1))]
            open_ = np.zeros(len(result), bool)
            open_[first] = result[first].max(axis=1) >> _RANK > rank
            going = open_[of]
            if not going.all():
                h, of, row = h[going], of[going], row[going]
                if not len(h):
                    break
    return result


def band_keys(signature: np.ndarray, band: int = BAND) -> np.ndarray:
    """A 64-bit key of each band of each signature."""
    parts = signature.reshape(len(signature), -1, band)
    key = np.arange(parts.shape[1], dtype=np.uint64) * ODD2 + np.zeros((len(parts), 1), np.uint64)
    for k in range(band):
        key = mix(key * ODD + parts[:, :, k])
    return key.view(np.int64)


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Size, 128-bit fingerprint and band keys of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=ROWS):
            hashes, at = shingle_sets(Texts(batch.column("text"), lower=True), size)
            keys = pa.FixedSizeListArray.from_arrays(band_keys(signatures(hashes, at)).ravel(), BANDS).cast(pa.list_(pa.int64()))
            columns = [batch.column("doc_id"), np.diff(at), fingerprint(hashes, at), fingerprint(mix(hashes ^ ODD), at), keys]
            yield pa.record_batch(columns, ["doc_id", "n", "print_a", "print_b", "bands"])

    return docs.mapInArrow(run, "doc_id long, n long, print_a long, print_b long, bands array<long>")


def _linked(n: Column, m: Column, apart: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that differ in ``apart`` shingles are similar enough."""
    return apart * (100 + percent) <= (n + m) * (100 - percent)


def _compared(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The pairs ``(a, b)`` with their sizes ``n, m`` and all shingles that only one of both has."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(sets.select("id", "doc_id", "print_a"), "id"), "compared_sets")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=ROWS):
            hashes, at = shingle_sets(Texts(batch.column("text"), lower=True), size)
            same = fingerprint(hashes, at) == np.asarray(batch.column("print_a"))  # a repeated id may have other texts
            packed = pa.array([hashes[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())
            yield pa.record_batch({"id": batch.column("id"), "shingles": packed}).filter(pa.array(same))

    # The compared sets grow with the corpus, so they are never sent to every executor.
    texts = docs.join(wanted.hint("merge"), "doc_id").select("id", "print_a", "text")
    shingles = stored(texts.mapInArrow(whole, "id long, shingles binary").dropDuplicates(["id"]), "shingle_sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "x"):
            sides = [[np.frombuffer(x.as_py(), np.uint64) for x in batch.column(name)] for name in "xy"]
            apart = pa.array([np.setxor1d(x, y, assume_unique=True).view(np.int64) for x, y in zip(*sides)], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("a"), batch.column("b"), *(pa.array(list(map(len, x)), pa.int64()) for x in sides), apart], ["a", "b", "n", "m", "apart"])

    both = pairs.join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return stored(both.mapInArrow(compare, "a long, b long, n long, m long, apart array<long>"), "compared_pairs")


def _forest(links: DataFrame) -> DataFrame:
    """At most one link for each set of a task, which join what the task's links join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (above := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[above]
            return x

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        ids = list(parent)
        yield pa.record_batch({"a": pa.array(ids, pa.int64()), "b": pa.array(map(root, ids), pa.int64())})

    return links.select("a", "b").mapInArrow(run, "a long, b long")


def _leader_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the leaders of its buckets: the sets that share most buckets with others."""
    members = sets.select("id", F.explode("bands").alias("key"))
    shared = members.groupBy("key").count().where("count > 1")
    members = stored(members.join(shared, "key"), "buckets")
    members = members.join(members.groupBy("id").agg(F.sum("count").alias("met")), "id")
    leaders = members.groupBy("key").agg(F.max(F.struct("met", "id")).alias("lead")).select("key", F.col("lead.id").alias("b"))
    return members.select("key", F.col("id").alias("a")).join(leaders, "key").where("a != b").select("a", "b").distinct()


def _beside_leaders(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with one leader, in different groups, that may still be similar.

    If two sets are similar, the shingles in which both differ from their leader bound how far
    they are apart. The pair meets in the rarest of these shingles; its place among all
    differences of either set bounds how many more can follow.
    """
    placed = compared.join(groups.toDF("a", "component"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    leaders = groups.toDF("b", "of_leader")
    placed = placed.join(leaders, "b", "left").withColumn("of_leader", F.coalesce("of_leader", "b"))
    mixed = placed.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("b")
    placed = placed.join(mixed, "b").select("a", "b", "n", "component", F.size("apart").alias("k"), (F.col("component") != F.col("of_leader")).alias("outside"), F.explode("apart").alias("shingle"))
    placed = stored(placed, "differences")
    usual = placed.groupBy("b", "shingle").agg(F.count("*").alias("sharing"), F.max("outside").alias("met")).where("sharing > 1 and met").drop("met")
    order = Window.partitionBy("a", "b").orderBy(F.desc("sharing"), "shingle")
    # ``left`` counts this shingle and all shared ones after it in the order from rare to usual.
    ranked = placed.join(usual, ["b", "shingle"]).withColumn("left", F.row_number().over(order))
    # A set that isn't similar to the leader can only be similar to sets that share this part of
    # their own differences with it.
    enough = F.col("left") * (100 + percent) >= F.col("k") * percent
    ranked = stored(ranked.where(F.col("outside") | enough), "ranked_differences")
    x, y = ranked.where("outside").alias("x"), ranked.where(enough).alias("y")
    apart = F.col("x.k") + F.col("y.k") - 2 * F.least("x.left", "y.left")
    near = _linked(F.col("x.n"), F.col("y.n"), apart, percent) & (F.col("x.component") != F.col("y.component"))
    met = x.join(y, (F.col("x.b") == F.col("y.b")) & (F.col("x.shingle") == F.col("y.shingle")) & near)
    return met.select(F.greatest("x.a", "y.a").alias("a"), F.least("x.a", "y.a").alias("b")).distinct()


def duplicate_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Size of each document's shingle set, its group, and whether it is the one to keep.

    Two documents link when ``100 * intersection >= percent * union`` of their sets of ``size``
    words; ``component_id`` is the smallest id reachable over links. Null and empty texts and
    those without words link with nothing. Rows without an id have no group and are kept; rows
    that repeat an id share its group. Other columns are ignored. Below 85 % the bands would miss
    more links, so smaller values of ``percent`` are refused.
    """
    if percent < PERCENT:
        raise ValueError(f"percent must be at least {PERCENT}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(_signed(docs, size), "signatures")
    known = found.where("n > 0 and doc_id is not null")
    sets = known.groupBy("print_a", "print_b", "n").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    sets = stored(sets.withColumn("id", F.monotonically_increasing_id()), "distinct_sets")

    similar = _linked(F.col("n"), F.col("m"), F.size("apart"), percent)
    compared = _compared(stored(_leader_pairs(sets), "leader_pairs"), sets, docs, size)
    links = stored(_forest(compared.where(similar)), "linked_sets")
    groups = connected(links)
    open_pairs = stored(_beside_leaders(compared, groups, percent), "open_pairs")
    if not open_pairs.isEmpty():
        groups = connected(links.unionByName(_forest(_compared(open_pairs, sets, docs, size).where(similar))))

    placed = sets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = stored(placed.join(smallest, "component").select("print_a", "print_b", "n", "component_id"), "placed_sets")
    rows = found.select("doc_id", "print_a", "print_b", "n").join(placed, ["print_a", "print_b", "n"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, of which the smallest id is kept."""
    return duplicate_groups(read_table(spark, root, "documents"))
