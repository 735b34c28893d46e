"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a, b), as ``node, component``.

    A component is named by its smallest node. Each pass links all neighbours of a node to the
    smallest one, first the larger neighbours and then the smaller, until every component is a
    star; the number of passes grows with the logarithm of the number of nodes.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links, before = materialize(links.distinct(), "links"), None
    while True:
        # A sum of all links tells whether the pass has changed any.
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        larger = materialize(larger.distinct(), "links")
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = materialize(smaller.unionByName(least.withColumnRenamed("least", "component")).distinct(), "links")
    return links.unionByName(links.select(F.col("component").alias("node"), "component").distinct())
