"""Scalar column helpers: calendar parts, week labels, composite keys, text cleaning, NaN handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def zone_key(comuna: str = "COMUNA", barrio: str = "BARRIO") -> Column:
    """``COMUNA || '_' || BARRIO``; null when either part is null."""
    return F.concat(F.col(comuna), F.lit("_"), F.col(barrio))


def calendar_year(ts: str) -> Column:
    return F.year(F.col(ts)).cast("int")


def iso_week(ts: str) -> Column:
    """ISO-8601 week number (1-53) of the timestamp's date."""
    return F.weekofyear(F.col(ts)).cast("int")


def week_label(year: Column, week: Column) -> Column:
    """Unpadded ``<year>_<week>`` label, e.g. ``2018_1``."""
    return F.concat(year.cast("string"), F.lit("_"), week.cast("string"))


def with_week_period(df: DataFrame, ts: str = "fecha_hecho") -> DataFrame:
    """Adds ``anio`` (calendar year), ``semana`` (ISO week) and ``period`` = anio_semana.

    Calendar year paired with ISO week is the project's period label: 2018-12-31 is
    ``2018_1`` and 2022-01-01 is ``2022_52``.
    """
    return (
        df.withColumn("anio", calendar_year(ts))
        .withColumn("semana", iso_week(ts))
        .withColumn("period", week_label(F.col("anio"), F.col("semana")))
    )


def year_range(ts: str, first: int, last: int) -> Column:
    """Half-open timestamp range covering calendar years first..last (pushable to scans)."""
    return (F.col(ts) >= F.lit(f"{first}-01-01 00:00:00").cast("timestamp_ntz")) & (
        F.col(ts) < F.lit(f"{last + 1}-01-01 00:00:00").cast("timestamp_ntz")
    )


def usable(c: str) -> Column:
    """A coordinate that is neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replaces NaN by null in floating-point columns (all of them by default)."""
    targets = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in targets})


def strip_ws(c: Column) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def one_hot(df: DataFrame, col: str, values: list, prefix: str) -> DataFrame:
    """One 0/1 indicator column ``<prefix><value>`` per listed level."""
    return df.withColumns({f"{prefix}{v}": F.col(col).eqNullSafe(F.lit(v)).cast("int") for v in values})
