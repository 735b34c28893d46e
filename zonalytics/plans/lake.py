"""Lake jobs over landed zone feature files: staged cleaning, typing and quality profiles.

Nothing is collected: every step is a DataFrame transformation written back with the
DataFrame writer. Only column names (schema metadata) are compared on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import strip_ws
from zonalytics.schema import FEATURE_CONTRACT, FEATURE_CONTRACT_COLUMNS, STAGED_DROP_COLUMNS
from zonalytics.session import fresh_output, output_root
from zonalytics.sources.datasets import replace_dataset
from zonalytics.sources.tables import read_table, write_delimited, write_parquet

DATE_FORMAT = "dd-MM-yyyy"


def staged_columns(raw: DataFrame) -> list[str]:
    """file_name then the contract columns kept by the staged ETL, in file order."""
    return ["file_name"] + [c for c in FEATURE_CONTRACT_COLUMNS if c not in STAGED_DROP_COLUMNS and c in raw.columns]


def staged_etl(raw: DataFrame) -> DataFrame:
    """Drops identifiers, area and geometry; nulls become '0'; line feeds become spaces.

    Carriage returns stay and nothing is trimmed or typed: every value remains text.
    """
    return raw.select(
        *[F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("0")), "\n", " ").alias(c) for c in staged_columns(raw)]
    )


def lake_staged_etl(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Landed zone feature rows to the pre-stage text copy and the post-stage Parquet dataset.

    Each run replaces the post-stage dataset at ``dataset`` (by default in the output folder)
    as a whole; the text copy goes to a new folder.
    """
    staged = staged_etl(read_table(spark, root, "zone_stats_raw"))
    write_delimited(staged, f"{fresh_output(spark, 'lake_staged_etl')}/pre_stage", sep="|", header=True)
    return spark.read.parquet(replace_dataset(staged, dataset or f"{output_root(spark)}/zone_features_post_stage"))


LAKE_STAGED_ETL_SQL = "SELECT file_name, " + ", ".join(
    f"replace(coalesce({c}, '0'), chr(10), ' ') AS {c}" for c in FEATURE_CONTRACT_COLUMNS if c not in STAGED_DROP_COLUMNS
) + " FROM zone_stats_raw"


def _clean_text(c: str) -> Column:
    return strip_ws(F.col(c).cast("string"))


def typed_value(c: str, kind: str) -> Column:
    """The contract type of raw text column ``c``; blanks, junk and bad values become null."""
    text = _clean_text(c)
    if kind == "int":
        return F.expr(f"try_cast(try_cast(regexp_replace(`{c}`, '^\\\\s+|\\\\s+$', '') AS DECIMAL(38, 18)) AS INT)")
    if kind == "dec":
        return F.expr(f"try_cast(regexp_replace(`{c}`, '^\\\\s+|\\\\s+$', '') AS DECIMAL(38, 2))")
    if kind == "date":
        return F.when(text.rlike(r"^\d{2}-\d{2}-\d{4}$"), F.expr(f"try_to_date(regexp_replace(`{c}`, '^\\\\s+|\\\\s+$', ''), '{DATE_FORMAT}')"))
    return F.col(c).cast("string")


def type_to_contract(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 59 contract columns, typed, in contract order (missing columns are null).

    The columns in ``keep`` come first, as they are.
    """
    cols = []
    for name, kind in FEATURE_CONTRACT:
        if name in raw.columns:
            cols.append(typed_value(name, kind).alias(name))
        else:
            target = {"int": "int", "dec": "decimal(38,2)", "date": "date"}.get(kind, "string")
            cols.append(F.lit(None).cast(target).alias(name))
    return raw.select(*(keep or []), *cols)


def lake_typed(spark: SparkSession, root: str) -> DataFrame:
    """The landed zone feature table typed to its contract (one row per landed row)."""
    return type_to_contract(read_table(spark, root, "zone_stats_raw"))


def _typed_sql(c: str, kind: str) -> str:
    t = f"trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
    if kind == "int":
        return f"TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38, 18))) AS INT)"
    if kind == "dec":
        return f"TRY_CAST({t} AS DECIMAL(38, 2))"
    if kind == "date":
        return f"CASE WHEN regexp_full_match({t}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN TRY_CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END"
    return c


LAKE_OBSERVABILITY_SQL = "SELECT " + ", ".join(f"{_typed_sql(c, k)} AS {c}" for c, k in FEATURE_CONTRACT) + " FROM zone_stats_raw"


def column_profile_of(raw: DataFrame) -> DataFrame:
    """One quality row per contract column: range, nulls, distinct values and failed casts.

    Range, nulls and failed casts come from one wide aggregation; distinct counts from
    an unpivot to (column, value) whose duplicates collapse in partial aggregation.
    """
    typed = raw.select(
        *[typed_value(c, k).alias(f"t{i}") if c in raw.columns else F.lit(None).alias(f"t{i}") for i, (c, k) in enumerate(FEATURE_CONTRACT)],
        *[
            (_clean_text(c).isNotNull() & (_clean_text(c) != "")).alias(f"r{i}") if c in raw.columns else F.lit(False).alias(f"r{i}")
            for i, (c, _) in enumerate(FEATURE_CONTRACT)
        ],
    )
    aggs = []
    for i, (c, kind) in enumerate(FEATURE_CONTRACT):
        t = F.col(f"t{i}")
        numeric = kind in ("int", "dec")
        aggs += [
            (F.min(t).cast("double") if numeric else F.lit(None).cast("double")).alias(f"lo{i}"),
            (F.max(t).cast("double") if numeric else F.lit(None).cast("double")).alias(f"hi{i}"),
            F.count_if(t.isNull()).alias(f"nn{i}"),
            (F.count_if(F.col(f"r{i}") & t.isNull()) if kind != "text" else F.lit(0).cast("long")).alias(f"fc{i}"),
        ]
    wide = typed.agg(*aggs)
    stats = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("colum_name"),
                        (F.lit(0.0) if kind == "text" else F.col(f"lo{i}")).alias("valor_min"),
                        (F.lit(0.0) if kind == "text" else F.col(f"hi{i}")).alias("valor_max"),
                        F.col(f"nn{i}").alias("n_null"),
                        F.col(f"fc{i}").alias("n_failed_cast"),
                    )
                    for i, (c, kind) in enumerate(FEATURE_CONTRACT)
                ]
            )
        ).alias("s")
    ).select("s.*")
    long = typed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("colum_name"), F.col(f"t{i}").cast("string").alias("v")) for i, (c, _) in enumerate(FEATURE_CONTRACT)])
        ).alias("s")
    ).select("s.*")
    distinct = long.where(F.col("v").isNotNull()).groupBy("colum_name", "v").agg(F.lit(1).alias("_one")).groupBy("colum_name").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    return stats.join(distinct, "colum_name", "left").select(
        "colum_name", "valor_min", "valor_max", "n_null", F.coalesce(F.col("n_distinct"), F.lit(0)).alias("n_distinct"), "n_failed_cast"
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column quality profile of the landed zone feature table against its contract."""
    return column_profile_of(read_table(spark, root, "zone_stats_raw"))


def _column_profile_sql() -> str:
    parts = []
    for c, kind in FEATURE_CONTRACT:
        t = _typed_sql(c, kind)
        raw_present = f"trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> ''"
        lo = "0.0" if kind == "text" else (f"CAST(min({t}) AS DOUBLE)" if kind in ("int", "dec") else "CAST(NULL AS DOUBLE)")
        hi = "0.0" if kind == "text" else (f"CAST(max({t}) AS DOUBLE)" if kind in ("int", "dec") else "CAST(NULL AS DOUBLE)")
        failed = "0" if kind == "text" else f"count_if({c} IS NOT NULL AND {raw_present} AND {t} IS NULL)"
        parts.append(
            f"SELECT '{c}' AS colum_name, {lo} AS valor_min, {hi} AS valor_max, count_if({t} IS NULL) AS n_null, "
            f"count(DISTINCT {t}) AS n_distinct, {failed} AS n_failed_cast FROM zone_stats_raw"
        )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


def dataset_profile_of(raw: DataFrame) -> DataFrame:
    """Table-level quality row: size, repeated rows and schema drift against the contract."""
    spark = raw.sparkSession
    present = [c for c in FEATURE_CONTRACT_COLUMNS if c in raw.columns]
    missing = sorted(c for c in FEATURE_CONTRACT_COLUMNS if c not in raw.columns)
    unexpected = sorted(c for c in raw.columns if c not in FEATURE_CONTRACT_COLUMNS)
    n_rows = raw.agg(F.count(F.lit(1)).alias("n_rows"))
    n_distinct = raw.groupBy(*present).agg(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("n_distinct"))
    schema_row = spark.createDataFrame(
        [(len(raw.columns), missing, unexpected)], "n_columns int, missing_columns array<string>, unexpected_columns array<string>"
    )
    k = F.lit(1)
    return (
        n_rows.withColumn("_k", k)
        .join(n_distinct.withColumn("_k", k), "_k")
        .join(F.broadcast(schema_row.withColumn("_k", k)), "_k")
        .select(
            "n_rows",
            "n_columns",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicate_rows"),
            "missing_columns",
            "unexpected_columns",
        )
    )


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Table-level quality row of the landed zone feature table."""
    return dataset_profile_of(read_table(spark, root, "zone_stats_raw"))


DATASET_PROFILE_SQL = (
    "SELECT count(*) AS n_rows, 61 AS n_columns, count(*) - (SELECT count(*) FROM (SELECT DISTINCT "
    + ", ".join(FEATURE_CONTRACT_COLUMNS)
    + " FROM zone_stats_raw)) AS n_duplicate_rows, CAST([] AS VARCHAR[]) AS missing_columns, "
    "['file_name', 'landed_at'] AS unexpected_columns FROM zone_stats_raw"
)


def lake_observability(spark: SparkSession, root: str) -> DataFrame:
    """Types the landed table to its contract and writes typed data and quality profiles.

    All three tables are written as pipe-delimited text with header; the typed table is
    returned read back from its own Parquet copy.
    """
    raw = read_table(spark, root, "zone_stats_raw")
    typed = type_to_contract(raw)
    out = fresh_output(spark, "lake_observability")
    write_parquet(typed, f"{out}/typed_parquet")
    stored = spark.read.parquet(f"{out}/typed_parquet")
    write_delimited(stored, f"{out}/typed", sep="|", header=True)
    write_delimited(column_profile_of(raw), f"{out}/column_profile", sep="|", header=True)
    write_delimited(dataset_profile_of(raw), f"{out}/dataset_profile", sep="|", header=True)
    return stored
