"""From raw documents to token files: quality, near copies, benchmark leaks, mixing, encoding.

``run(spark, root)`` applies the stages in order. Each stage works on all that the stage before
kept, which is written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm import contamination, mixing, quality, similarity, token_files
from zonalytics.llm.arrays import stored
from zonalytics.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, root, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Two documents are near copies from 80 % of common five-word shingles on. Rows without an id of
    their own are judged by their texts and come after all others.
    """
    return similarity.keep_first(docs, size=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_leaking(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the order of their mix, in which smaller sources may come round again.

    The files' order is the mix: later stages read it from each row's place in its file.
    """
    return mixing.mix_sources(docs).repartitionByRange("position").sortWithinPartitions("position").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files in the order of the mix, and each document's place in them."""
    return token_files.encode_in_file_order(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
