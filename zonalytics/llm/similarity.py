"""Groups of documents whose sets of word shingles are almost the same.

An exact similarity join by prefix lists. Shingles are ordered from rare to frequent; two sets
that are similar enough must share a shingle among their first few. Each shingle has a list of
the sets that begin with it, and three rules skip most of a list:

* position: what follows a shingle in both sets bounds their overlap, and so does their size;
* parity sketches: differing bits bound the number of shingles that only one set has;
* set relations: each set is first compared with the leader of its part of the list, and with
  further leaders where the list is long. Two sets that the leaders' groups don't already join
  can overlap no more than one of them does with the first leader, plus what the other has
  beyond it. Only pairs that this leaves open are compared.

Copies of a set enter the lists once. Groups of any size are joined through their leaders, so
that no group is expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.arrays import ODD, Lookup, Texts, grams, mix, owners, slices, small_batches, stored
from zonalytics.sources.tables import read_table

SHINGLE = 3
PERCENT = 90
FREQUENT = 1 << 20
COUNTED = 2 << 20
SKETCH_BITS = 1024
SKETCH = SKETCH_BITS // 64
FOLDED = 4
LEADERS = 8
ROWS = 500
TEXT_BYTES = 1 << 18


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's set begins.

    A text with fewer words than ``size`` has its whole sequence as its only shingle.
    """
    texts.words()
    words, first = texts.word_hashes(), texts.first
    hashes, at = grams(words, first, size)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    if len(short):
        whole = [grams(words[first[k] : first[k + 1]], np.array([0, first[k + 1] - first[k]]), int(first[k + 1] - first[k]))[0][0] for k in short]
        hashes = np.insert(hashes, at[short], whole)
        at = at + np.concatenate([[0], np.cumsum(np.isin(np.arange(len(texts)), short))])
    owner = owners(at)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])


def fingerprint(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set: the sum of its shingles' hashes."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=total[1:])
    return np.diff(total[at]).view(np.int64)


def _frequent(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and their counts (32,767 at most), as far as they repeat within a task.

    A task compares ``COUNTED`` shingles at a time. The counts only order the shingles, which
    any order would do correctly; at most ``FREQUENT`` are kept.
    """

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(held)
        held.clear()
        hashes.sort()
        same = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
        begins, ends = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        return pa.record_batch({"shingle": hashes[begins].view(np.int64), "n": ends - begins + 1})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in slices(batches, size=TEXT_BYTES, rows=ROWS):
            held.append(shingle_sets(Texts(batch.column("text"), lower=True), size)[0])
            if sum(map(len, held)) > COUNTED:
                yield count(held)
        if held:
            yield count(held)

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    return np.asarray(top["shingle"]).view(np.uint64), np.minimum(top["n"], 2**15 - 1).astype(np.int16)


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Size, 128-bit fingerprint, sketch and prefix of each document's set."""
    frequent, counts = _frequent(docs, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(frequent)
        for batch in slices(batches, size=TEXT_BYTES, rows=ROWS):
            hashes, at = shingle_sets(Texts(batch.column("text"), lower=True), size)
            n, owner = np.diff(at), owners(at)
            print_a, print_b = fingerprint(hashes, at), fingerprint(mix(hashes ^ ODD), at)
            bits = np.bincount(owner * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=batch.num_rows * SKETCH_BITS)
            sketch = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)

            known = lookup(hashes)
            level = np.where(known >= 0, counts[known], 0) if len(counts) else np.zeros(len(hashes), np.int64)
            token = (level.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
            order = np.argsort(token)
            order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
            length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            ends = np.concatenate([[0], np.cumsum(length)])
            rows = np.arange(ends[-1]) + np.repeat(at[:-1] - ends[:-1], length)
            prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token[order[rows]].view(np.int64)))
            columns = [batch.column("doc_id"), pa.array(n), pa.array(print_a), pa.array(print_b), pa.FixedSizeListArray.from_arrays(sketch, SKETCH).cast(pa.list_(pa.int64())), prefix]
            yield pa.record_batch(columns, ["doc_id", "n", "print_a", "print_b", "sketch", "prefix"])

    schema = "doc_id long, n long, print_a long, print_b long, sketch array<long>, prefix array<long>"
    return docs.mapInArrow(run, schema)


def _enough(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether an overlap (or a bound of it) makes sets of ``n`` and ``m`` shingles similar."""
    return overlap * (100 + percent) >= percent * (n + m)


def _most(x: str, y: str, n: str, m: str, size: int = SKETCH) -> Column:
    """The largest overlap that the parity sketches ``x`` and ``y`` of two sets allow."""
    apart = reduce(add, (F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(size)))
    return F.least(F.floor((F.col(n) + F.col(m) - apart) / 2), n, m)


def _folded(sketch: str) -> Column:
    """A parity sketch of ``FOLDED`` numbers, for lists that hold each set many times."""
    return F.array(*(reduce(Column.bitwiseXOR, (F.col(sketch)[k] for k in range(j, SKETCH, FOLDED))) for j in range(FOLDED)))


def _overlaps(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact overlaps of the pairs ``(a, b)`` that pass the sketches, as ``a, b, n, m, overlap``.

    Other pairs can't be similar; they come back with the sketches' bound, and ``exact`` false.
    """
    about = sets.select("id", "n", "sketch")

    sketched = pairs.join(about.toDF("a", "n", "x"), "a").join(about.toDF("b", "m", "y"), "b")
    bounded = stored(sketched.select(*"abnm", _most(*"xynm").alias("overlap")), "bounded_pairs")
    open_ = _enough(F.col("overlap"), F.col("n"), F.col("m"), percent)
    wanted = bounded.where(open_).select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = stored(sets.select("id", "doc_id", "print_a").join(wanted, "id"), "compared_sets")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=TEXT_BYTES, rows=ROWS):
            hashes, at = shingle_sets(Texts(batch.column("text"), lower=True), size)
            same = fingerprint(hashes, at) == np.asarray(batch.column("print_a"))  # a repeated id may have other texts
            packed = pa.array([hashes[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())
            yield pa.record_batch({"id": batch.column("id"), "shingles": packed}).filter(pa.array(same))

    # The compared sets grow with the corpus, so they are never sent to every executor.
    texts = docs.join(wanted.hint("merge"), "doc_id").select("id", "print_a", "text")
    with small_batches(docs.sparkSession):
        shingles = stored(texts.mapInArrow(whole, "id long, shingles binary"), "shingle_sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), assume_unique=True)) for x, y in zip(batch.column("x"), batch.column("y"))]
            yield pa.record_batch([*(batch.column(c) for c in "abnm"), pa.array(found, pa.int64())], [*"abnm", "overlap"])

    both = bounded.where(open_).drop("overlap").join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b").select(*"abnmxy")
    exact = both.mapInArrow(compare, "a long, b long, n long, m long, overlap long").withColumn("exact", F.lit(True))
    with small_batches(docs.sparkSession):
        return stored(exact.unionByName(bounded.where(~open_).withColumn("exact", F.lit(False))), "overlaps")


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links (a, b)``, as ``id, component``.

    Each round moves every link to the smallest neighbour of its ends, first among larger ids,
    then among smaller ones, until each component is a star. The number of rounds grows with
    the logarithm of the longest chain.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, before = stored(links.where("a != b").select(larger, smaller).distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("id", "component").unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(least, "a")
        moved = down.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(moved.unionByName(least.toDF("a", "b")).where("a != b").select(larger, smaller).distinct(), "links")


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Size of each document's shingle set and the smallest id it is linked to, over any chain.

    Two documents link when ``100 * intersection >= percent * union``. Documents without words
    link with nothing and are their own group. Rows without an id have no group; rows that
    repeat an id each get a row, in the group of the id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with small_batches(docs.sparkSession):
        found = stored(_prefixes(docs, size, percent), "prefixes")
    known = found.where("n > 0 and doc_id is not null")
    copies = known.groupBy("print_a", "print_b", "n").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("prefix").alias("prefix"))
    sets = stored(copies.withColumn("id", F.monotonically_increasing_id()), "distinct_sets")

    # Lists of the sets that begin with each shingle, without shingles that only one set has.
    step = -math.log(percent / 100 - 0.005)
    lists = sets.select("id", "n", F.posexplode("prefix").alias("at", "token"))
    shared = stored(lists.groupBy("token").count().where("count > 1").withColumnRenamed("count", "sharing"), "shared_tokens")
    band = F.floor(F.log("n") / step).cast("int")
    lists = stored(lists.join(shared, "token").withColumn("band", band), "lists")

    # Each set against the leaders of its own and the next part of its lists.
    leaders = lists.groupBy("token", "band").agg(F.min(F.struct("id", "n", "at")).alias("lead"))
    # The same few sets lead in all long lists that they are in, so that most of these pairs coincide.
    further = F.array(*(F.min_by(F.struct("id", "n", "at"), F.xxhash64("id", F.lit(k))) for k in range(LEADERS)))
    further = lists.where(F.col("sharing") > 2 * LEADERS).groupBy("token", "band").agg(further.alias("leads"))
    every = leaders.unionByName(further.select("token", "band", F.explode(F.array_distinct("leads")).alias("lead")))
    near = every.select("token", "lead", F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    close = _enough(F.least(F.col("n") - F.col("at"), F.col("lead.n") - F.col("lead.at")), F.col("n"), F.col("lead.n"), percent)
    led = lists.join(near, ["token", "band"]).where((F.col("id") != F.col("lead.id")) & close)
    pairs = led.select(F.greatest("id", "lead.id").alias("a"), F.least("id", "lead.id").alias("b")).distinct()
    overlaps = _overlaps(pairs, sets, docs, size, percent)
    similar = F.col("exact") & _enough(F.col("overlap"), F.col("n"), F.col("m"), percent)
    links = overlaps.where(similar).select("a", "b")
    groups = connected(links)

    # What the leaders left open: sets of one list that are still in different groups. Each
    # brings its first leader and what it has in common with it.
    placed = lists.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("main"), F.max("component").alias("other")).where("main < other")
    placed = placed.join(mixed.select("token", "main"), "token").join(leaders.select("token", "band", F.col("lead.id").alias("lead")), ["token", "band"])
    known = overlaps.select("a", "b", "overlap", "exact")
    placed = placed.withColumns({"a": F.greatest("id", "lead"), "b": F.least("id", "lead")}).join(known, ["a", "b"], "left").drop("a", "b")
    itself = F.col("id") == F.col("lead")
    placed = placed.withColumns({"overlap": F.when(itself, F.col("n")).otherwise(F.col("overlap")), "exact": itself | F.coalesce("exact", F.lit(False))})
    placed = stored(placed.join(sets.select("id", _folded("sketch").alias("sketch")), "id").select(*placed.columns, "sketch"), "open_lists")
    x, y = placed.where("component != main").alias("x"), placed.alias("y")
    rest = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    for one, other in ("xy", "yx"):
        relation = F.col(f"{one}.overlap") + F.col(f"{other}.n") - F.col(f"{other}.overlap")
        rest = F.least(rest, F.when((F.col("x.lead") == F.col("y.lead")) & F.col(f"{other}.exact"), relation))
    apart = (F.col("x.component") != F.col("y.component")) & _enough(rest, F.col("x.n"), F.col("y.n"), percent)
    apart = apart & _enough(_most("x.sketch", "y.sketch", "x.n", "y.n", FOLDED), F.col("x.n"), F.col("y.n"), percent)
    opened = x.join(y, (F.col("x.token") == F.col("y.token")) & apart)
    opened = opened.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct().join(known.select("a", "b"), ["a", "b"], "left_anti")
    more = _overlaps(opened, sets, docs, size, percent).where(similar)
    if not more.isEmpty():
        groups = connected(links.unionByName(more.select("a", "b")))

    placed = sets.select("id", "doc_id", "print_a", "print_b", "n").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = stored(placed.join(smallest, "component").select("print_a", "print_b", "n", "component_id"), "placed_sets")
    of = found.select("doc_id", "print_a", "print_b", "n").join(placed, ["print_a", "print_b", "n"], "left")
    return of.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_first(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Rows whose id is missing or repeated are told apart by rows, and come after all others: of
    identical rows one stays, and different texts under one id are judged each on its own.
    Documents without words are all kept.
    """
    shared = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_id")), "shared_ids")
    same = docs["doc_id"].eqNullSafe(F.col("_id"))
    free = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    numbered = stored(docs.join(shared, same, "left_semi").withColumn("_key", F.monotonically_increasing_id() + free), "rows_without_own_id")
    keyed = docs.join(shared, same, "left_anti").withColumn("_key", F.col("doc_id").cast("long")).unionByName(numbered)
    groups = similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), size, percent)
    gone = stored(groups.where("component_id < doc_id").select(F.col("doc_id").alias("_key")), "dropped")
    return keyed.join(gone, "_key", "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_table(spark, root, "documents"))
