"""Order documents so that every stretch of training holds its sources in target shares.

Proportionate-fair scheduling: a source with weight ``w``, a fraction of the whole mix, gets its
block ``i`` released at slot ``floor(i / w)`` and due at ``ceil((i + 1) / w)``. Each slot
goes to the released block that is due first. Every block then meets its deadline, so at no
time is a source a whole block away from its weight, however long the mix is. Weights are
exact fractions. The slots of all blocks are a table with one short row for each block of
documents; documents find their place in it with a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.sources.tables import read_table

BLOCK_DOCS = 64
SMALLEST = 0.001  # the largest share of a source without a weight
POWER = 0.9
MAX_EPOCHS = 4
BUCKET_ROWS = 5000
MOST_BLOCKS = 1 << 40


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the same proportions."""
    ratios = [float(w).as_integer_ratio() for w in weights]
    common = max(below for _, below in ratios)  # all are powers of two
    return [above * (common // below) for above, below in ratios]


def schedule(weights: list[int], first: list[int], most: list[int]) -> Iterator[tuple[int, int, int]]:
    """Slot, source and number of each block, until all sources had their ``first`` blocks.

    A source has ``most`` blocks; the slots that it would get after them stay empty.
    """
    total, left, slot = sum(weights), sum(first), 0
    waiting = [(0, k, 0) for k in range(len(weights))]  # by release
    ready: list[tuple[int, int, int]] = []  # by deadline
    while left:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, k, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * total // weights[k]), k, i))
        _, k, i = heapq.heappop(ready)
        yield slot, k, i
        left -= i < first[k]
        slot += 1
        if i + 1 < most[k]:
            heapq.heappush(waiting, ((i + 1) * total // weights[k], k, i + 1))


def _name(source: str | None) -> str:
    """A source's key in joins, which null must not break."""
    return "" if source is None else f"={source}"


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = POWER, block: int = BLOCK_DOCS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Every document with its ``position`` in the mix and its ``epoch`` (0 at first).

    Without ``weights``, a source weighs its number of documents to the ``power``. The mix
    ends with the first pass over the source that lasts longest; sources that run out before
    repeat, up to ``max_epochs`` passes, after which their slots stay empty. Each document
    appears at least once. Within a source, documents come in the order of a hash of their
    id. A null source is a source of its own; sources without a weight get the smallest weight,
    or a thousandth of all weights if that is less.
    Columns named ``position`` or ``epoch`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("position", "epoch")
    sizes = [(r.source, r.n) for r in docs.groupBy("source").agg(F.count("*").alias("n")).orderBy("source").collect()]
    if not sizes:
        return docs.select("*", F.lit(0).cast("long").alias("position"), F.lit(0).alias("epoch"))
    wanted = [max(weights.get(s, 0.0), 0.0) if weights else n**power for s, n in sizes]
    lowest = min([w for w in wanted if w] + [SMALLEST * sum(wanted)]) or 1.0
    exact = whole_weights([w or lowest for w in wanted])
    blocks = schedule(exact, [-(-n // block) for _, n in sizes], [-(-n * max_epochs // block) for _, n in sizes])
    slots = np.fromiter(blocks, [("slot", np.int64), ("source", np.int64), ("number", np.int64)])
    slots = F.broadcast(spark.createDataFrame(pa.table({"_block": slots["source"] * MOST_BLOCKS + slots["number"], "_slot": slots["slot"]})))
    plan = F.broadcast(spark.createDataFrame([(_name(s), n, k * MOST_BLOCKS) for k, (s, n) in enumerate(sizes)], "_source string, _size long, _first long"))

    # Number the documents of each source in buckets, so that no source is sorted in one task.
    buckets = sum(n for _, n in sizes) // BUCKET_ROWS + 1
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keyed = docs.withColumns({"_source": name, "_key": F.xxhash64("doc_id")}).withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    counts = keyed.groupBy("_source", "_bucket").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_n")
    starts = counts.select("_source", "_bucket", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_key", "doc_id")) - 1
    placed = keyed.withColumn("_within", within).join(starts, ["_source", "_bucket"]).join(plan, "_source")

    place = F.col("_before") + F.col("_within") + F.col("epoch") * F.col("_size")
    mixed = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))).withColumn("_place", place)
    mixed = mixed.withColumn("_block", F.col("_first") + F.floor(F.col("_place") / block)).join(slots, "_block")
    position = (F.col("_slot") * block + F.col("_place") % block).cast("long")
    return mixed.withColumn("position", position).select(*docs.columns, "position", "epoch")


def mixing_order(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in the mix of its sources."""
    return mix_sources(read_table(spark, root, "documents").select("doc_id", "source"))
