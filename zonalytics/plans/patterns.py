"""Circumstances of incidents that occur together more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.plans.locating import plain_name
from zonalytics.session import materialize
from zonalytics.sources.tables import read_thefts

ATTRIBUTES = ["modalidad", "arma_medio", "lugar", "medio_transporte", "sexo", "estado_civil", "grupo_bien"]
UNKNOWN = "sin dato"
# Least share of all rows that must have a pattern.
LEAST_PERCENT = 1


def known_text(name: str) -> Column:
    """A text in lower case without accents and surplus white space; null when it is unknown."""
    text = plain_name(name)
    return F.when(text != UNKNOWN, text)


def frequent_patterns(rows: DataFrame, attributes: list[str], percent: int = LEAST_PERCENT) -> DataFrame:
    """Sets of two or more ``attribute=value`` items that ``percent`` of the rows have together.

    ``lift`` is the pattern's share of all rows, divided by what it would be if its items had
    nothing to do with each other. Rows are counted by their values first. Values that are too
    rare by themselves are then left out, so that what remains has at most ``100 / percent``
    values for each attribute, however many rows there are.
    """
    spellings = materialize(rows.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n")), "spellings")
    known = spellings.select("n", *[known_text(a).alias(a) for a in attributes])
    known = materialize(known.groupBy(*attributes).agg(F.sum("n").alias("n")), "combinations")
    total = known.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * 100 >= total * percent

    values = known.select("n", F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("v"))
    common = values.where("v.value is not null").groupBy("v.attribute", "v.value").agg(F.sum("n").alias("n")).where(often).collect()
    kept = known.select("n", *[F.when(F.col(a).isin([r.value for r in common if r.attribute == a]), F.col(a)).alias(a) for a in attributes])

    cube = kept.cube(*attributes).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out")).where(often)
    items = F.array_compact(F.array(*[F.concat(F.lit(f"{a}="), F.col(a)) for a in attributes]))
    sets = cube.select(F.array_sort(items).alias("items"), "n", (len(attributes) - F.bit_count("left_out")).alias("size"))
    # Where an attribute takes part but isn't known, the row is no pattern.
    sets = materialize(sets.where(F.size("items") == F.col("size")), "patterns")
    single = sets.where("size = 1").select(F.col("items")[0].alias("item"), (F.col("n") / total).alias("share"))
    parts = sets.where("size > 1").select("items", "n", F.explode("items").alias("item")).join(single, "item")
    return parts.groupBy("items", "n").agg((F.col("n") / total / F.product("share")).alias("lift"))


def theft_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Methods, weapons, places, victims and goods that at least 1% of all incident rows share."""
    return frequent_patterns(read_thefts(spark, root), ATTRIBUTES)
