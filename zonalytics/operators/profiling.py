"""Table and column profiling as single-pass aggregations.

Each profile is one ``agg`` over the table (partial aggregation on the map side, so
only one small row per task is shuffled), reshaped with ``unpivot`` afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def present(df: DataFrame, c: str):
    """Condition: value is neither null nor, for floating-point columns, NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if _is_float(df, c) else col.isNotNull()


def value_or_null(df: DataFrame, c: str):
    """The value, with NaN read as null for floating-point columns."""
    return F.when(present(df, c), F.col(c))


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column: position, type, total rows and present values."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(present(df, c)).alias(f"p{i}") for i, c in enumerate(cols)],
    )
    meta = [(i + 1, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)]
    stacked = counts.select(
        "__n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(pos).alias("position"),
                        F.lit(dtype).alias("data_type"),
                        F.col(f"p{pos - 1}").alias("n_present"),
                    )
                    for pos, c, dtype in meta
                ]
            )
        ).alias("s"),
    )
    return stacked.select(
        "s.column_name", "s.position", "s.data_type", F.col("__n").alias("n_rows"), "s.n_present"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows where the value is null (or NaN for doubles)."""
    cols = df.columns
    counts = df.agg(*[F.count_if(~present(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("n_missing")) for i, c in enumerate(cols)])
        ).alias("s")
    ).select("s.*")


def uninformative_columns(df: DataFrame) -> DataFrame:
    """Columns with no or exactly one distinct non-null value, with that count.

    Decided from ``min`` and ``max`` of each column in one pass: no distinct-count
    expansion is needed to tell 0, 1 and "more" apart.
    """
    cols = df.columns
    bounds = df.agg(
        *[F.min(value_or_null(df, c)).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(value_or_null(df, c)).alias(f"hi{i}") for i, c in enumerate(cols)],
    )
    rows = bounds.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.when(F.col(f"hi{i}").isNull(), F.lit(0))
                        .when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.lit(1))
                        .otherwise(F.lit(2))
                        .cast("long")
                        .alias("n_distinct"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    ).select("s.*")
    return rows.where(F.col("n_distinct") <= 1)


def _as_text(df: DataFrame, c: str):
    return value_or_null(df, c).cast("string")


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every (column, value) with its row count; null is a value of its own."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols])).alias("s")
    ).select("s.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null value frequencies per column, ranked by count desc then value asc."""
    counts = distinct_values(df, cols).where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-null values per column, exact for small domains.

    The table is unpivoted to (column, value) and a HyperLogLog++ sketch is kept per
    column (partial sketches are merged after the shuffle of one row per column and
    task). Columns whose estimate could be at most ``exact_below`` get an exact count in
    a second pass; their domains are small, so partial aggregation collapses them early.
    """
    cols = df.columns
    margin = 1.0 + 5.0 * rsd
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols])).alias("s")
    ).select("s.*")
    sketched = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("n_distinct_approx"))
    found = {r["column_name"]: r["n_distinct_approx"] for r in sketched.collect()}
    # One estimate per column: a table as wide as the input schema, not as long as the data.
    estimates = df.sparkSession.createDataFrame(
        [(c, float(found.get(c, 0.0))) for c in cols], "column_name string, n_distinct_approx double"
    )
    small = [c for c in cols if found.get(c, 0.0) <= exact_below * margin]
    if not small:
        return estimates
    exact = (
        long.where(F.col("column_name").isin(small) & F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("double").alias("exact"))
    )
    return estimates.join(F.broadcast(exact), "column_name", "left").select(
        "column_name",
        F.when(F.col("column_name").isin(small), F.coalesce(F.col("exact"), F.lit(0.0)))
        .otherwise(F.col("n_distinct_approx"))
        .alias("n_distinct_approx"),
    )


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
