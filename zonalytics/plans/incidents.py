"""Jobs over the raw incident extract: profiling, cleaning and the located zone counts.

Each job takes ``(spark, root)`` where ``root`` holds the input tables; jobs that
persist results write into a fresh folder under the session's output root and return
the written table read back, so the caller's result is exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.functions.columns import calendar_year, iso_week, usable, week_label, year_range, zone_key
from zonalytics.operators import profiling
from zonalytics.operators.spatial import (
    DEFAULT_CELL,
    group_index,
    locate_points,
    locate_points_in_groups,
    region_index,
)
from zonalytics.plans.common import (
    STUDY_FIRST_YEAR,
    STUDY_LAST_YEAR,
    CITY_LON_MAX,
    CITY_LON_MIN,
    located_study_thefts,
    read_zones,
    zone_index,
)
from zonalytics.plans.oracle_sql import LOCATED_SQL, ZONE_EDGES_SQL, point_hits_sql
from zonalytics.schema import THEFT_COLUMNS, UNINFORMATIVE_THEFT_COLUMNS, VALUE_COUNT_COLUMNS
from zonalytics.session import fresh_output
from zonalytics.sources.tables import read_table, read_thefts, write_delimited, write_parquet

# Valid coordinate ranges of the city (inclusive) used by the coordinate audit.
AUDIT_LAT_RANGE = (6.15, 6.38)
AUDIT_LON_RANGE = (-76.0, -75.4)
# What the records of one incident share: time, place and victim.
INCIDENT_COLUMNS = ["fecha_hecho", "latitud", "longitud", "sexo", "edad", "estado_civil"]
# Cell width, degrees, of the incident density map.
DENSITY_CELL = 0.01


# --------------------------------------------------------------------------- flagship


def weekly_zone_counts(spark: SparkSession, root: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """How many incidents happened in each zone each week.

    Study years 2018-2022 and the strict longitude bounds are applied before the
    spatial join (pushed into the scan); a border point counts in every zone it
    touches. The zone x week counts are written as Parquet and returned.
    """
    located = located_study_thefts(spark, root, cell)
    counts = (
        located.groupBy("zone_key", calendar_year("fecha_hecho").alias("anio"), iso_week("fecha_hecho").alias("semana"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("zone_key", "anio", "semana", week_label(F.col("anio"), F.col("semana")).alias("period"), "n")
    )
    path = write_parquet(counts, fresh_output(spark, "weekly_zone_counts"))
    return spark.read.parquet(path)


WEEKLY_ZONE_COUNTS_SQL = (
    LOCATED_SQL
    + """
SELECT zone_key, CAST(year(fecha_hecho) AS INT) AS anio, CAST(weekofyear(fecha_hecho) AS INT) AS semana,
       CAST(year(fecha_hecho) AS VARCHAR) || '_' || CAST(weekofyear(fecha_hecho) AS VARCHAR) AS period,
       count(*) AS n
FROM located GROUP BY ALL
"""
)


def point_in_zone(spark: SparkSession, root: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Every incident located in every zone containing it (all rows, all zones)."""
    thefts = read_thefts(spark, root).select("fecha_hecho", "latitud", "longitud")
    located = locate_points(thefts, zone_index(read_zones(spark, root), cell), "longitud", "latitud", cell)
    return located.select("fecha_hecho", "latitud", "longitud", "OBJECTID", "zone_key")


POINT_IN_ZONE_SQL = (
    "WITH "
    + ZONE_EDGES_SQL
    + """,
pts AS (
  SELECT row_number() OVER () AS rid, fecha_hecho, latitud AS py, longitud AS px FROM thefts
  WHERE latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud)
),"""
    + point_hits_sql("pts")
    + """
SELECT p.fecha_hecho, p.py AS latitud, p.px AS longitud, h.OBJECTID, a.zone_key
FROM hits h JOIN pts p USING (rid) JOIN zattr a USING (OBJECTID)
"""
)


def top_zones_by_thefts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` zones with most located study-window incidents (top-k report)."""
    totals = weekly_zone_counts(spark, root).groupBy("zone_key").agg(F.sum("n").alias("n"))
    top = totals.orderBy(F.desc("n"), F.asc("zone_key")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("zone_key"))).cast("int").alias("rank"),
        "zone_key",
        "n",
    )


TOP_ZONES_BY_THEFTS_SQL = (
    LOCATED_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, zone_key) AS INT) AS rank, zone_key, count(*) AS n
FROM located GROUP BY zone_key ORDER BY n DESC, zone_key LIMIT 10
"""
)


def monthly_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zone x month-of-year counts pooled over the study years; empty months are null."""
    located = located_study_thefts(spark, root).withColumn("month", F.month("fecha_hecho"))
    wide = located.groupBy("zone_key").pivot("month", list(range(1, 13))).agg(F.count(F.lit(1)))
    return wide.select("zone_key", *[F.col(str(m)).cast("long").alias(f"m{m:02d}") for m in range(1, 13)])


MONTHLY_MATRIX_SQL = (
    LOCATED_SQL
    + "SELECT zone_key, "
    + ", ".join(
        f"CASE WHEN count_if(month(fecha_hecho) = {m}) > 0 THEN count_if(month(fecha_hecho) = {m}) END AS m{m:02d}"
        for m in range(1, 13)
    )
    + " FROM located GROUP BY zone_key"
)


def unpivot_months(spark: SparkSession, root: str) -> DataFrame:
    """The zone x month matrix back in long form, empty cells dropped."""
    wide = monthly_matrix(spark, root)
    long = wide.unpivot("zone_key", [f"m{m:02d}" for m in range(1, 13)], "mcol", "n")
    return long.where(F.col("n").isNotNull()).select(
        "zone_key", F.substring("mcol", 2, 2).cast("int").alias("month"), "n"
    )


UNPIVOT_MONTHS_SQL = LOCATED_SQL + (
    "SELECT zone_key, CAST(month(fecha_hecho) AS INT) AS month, count(*) AS n FROM located GROUP BY ALL"
)


def observed_periods(counts: DataFrame) -> list[str]:
    """Observed week labels in date order (bounded by the calendar, not by the data)."""
    rows = counts.select("anio", "semana", "period").distinct().orderBy("anio", "semana").collect()
    return [r["period"] for r in rows]


def weekly_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zone x week wide matrix of counts, zero-filled, one column per observed week label."""
    counts = weekly_zone_counts(spark, root)
    periods = observed_periods(counts)
    wide = counts.groupBy("zone_key").pivot("period", periods).agg(F.sum("n"))
    return wide.fillna(0, subset=periods)


def weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Dense zone x week panel: observed zones x observed periods, absent cells 0.

    The spine is built without a cartesian join: the observed periods (bounded by the
    calendar) are gathered into one array and exploded against each observed zone.
    """
    counts = weekly_zone_counts(spark, root)
    return dense_panel(counts)


def dense_panel(counts: DataFrame) -> DataFrame:
    periods = counts.agg(
        F.array_sort(F.collect_set(F.struct("anio", "semana", "period"))).alias("periods")
    ).withColumn("_k", F.lit(1))
    zones = counts.select("zone_key").distinct().withColumn("_k", F.lit(1))
    spine = zones.join(F.broadcast(periods), "_k").select("zone_key", F.explode("periods").alias("p")).select(
        "zone_key", "p.anio", "p.semana", "p.period"
    )
    panel = spine.join(counts.select("zone_key", "period", "n"), ["zone_key", "period"], "left")
    return panel.select(
        "zone_key",
        "period",
        "semana",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("casos"),
        *[(F.col("anio") == y).cast("int").alias(f"anio_{y}") for y in range(STUDY_FIRST_YEAR, STUDY_LAST_YEAR + 1)],
    )


WEEKLY_PANEL_SQL = (
    WEEKLY_ZONE_COUNTS_SQL.replace("SELECT zone_key, CAST(year", "SELECT zone_key AS zk, CAST(year", 1)
    .replace("WITH ", "WITH wz AS (WITH ", 1)
    + """)
SELECT z.zk AS zone_key, p.period, p.semana, coalesce(w.n, 0) AS casos,
  """
    + ", ".join(f"CAST(p.anio = {y} AS INT) AS anio_{y}" for y in range(STUDY_FIRST_YEAR, STUDY_LAST_YEAR + 1))
    + """
FROM (SELECT DISTINCT zk FROM wz) z CROSS JOIN (SELECT DISTINCT anio, semana, period FROM wz) p
LEFT JOIN wz w ON w.zk = z.zk AND w.period = p.period
"""
)


def district_yearly_counts(spark: SparkSession, root: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Incidents per district and calendar year, all years, strict longitude bounds.

    Zones are grouped into districts in the index, so a point on the border of two
    zones of one district counts once for it, with no deduplication pass.
    """
    thefts = (
        read_thefts(spark, root)
        .where((F.col("longitud") > CITY_LON_MIN) & (F.col("longitud") < CITY_LON_MAX))
        .select("fecha_hecho", "latitud", "longitud")
    )
    districts = group_index(zone_index(read_zones(spark, root), cell), "COMUNA")
    located = locate_points_in_groups(thefts, districts, "COMUNA", "longitud", "latitud", cell)
    return located.groupBy(F.col("COMUNA").alias("comuna"), calendar_year("fecha_hecho").alias("anio")).agg(
        F.count(F.lit(1)).alias("n")
    )


DISTRICT_YEARLY_COUNTS_SQL = (
    "WITH "
    + ZONE_EDGES_SQL
    + """,
pts AS (
  SELECT row_number() OVER () AS rid, fecha_hecho, latitud AS py, longitud AS px FROM thefts
  WHERE longitud > -76 AND longitud < -75.4 AND latitud IS NOT NULL AND NOT isnan(latitud)
),"""
    + point_hits_sql("pts")
    + """
SELECT comuna, anio, count(*) AS n FROM (
  SELECT DISTINCT h.rid, a.COMUNA AS comuna, CAST(year(p.fecha_hecho) AS INT) AS anio
  FROM hits h JOIN pts p USING (rid) JOIN zattr a USING (OBJECTID)
) GROUP BY ALL
"""
)


def count_thefts_per_block(spark: SparkSession, root: str, cell: float = 0.002) -> DataFrame:
    """Located study-window incidents per city block (all blocks, 0 when none)."""
    blocks = read_table(spark, root, "blocks").withColumn("parent_key", zone_key())
    thefts = read_thefts(spark, root).where(year_range("fecha_hecho", STUDY_FIRST_YEAR, STUDY_LAST_YEAR))
    index = region_index(blocks, "indice_man", cell=cell)
    located = locate_points(thefts.select("latitud", "longitud"), index, "longitud", "latitud", cell)
    counts = located.groupBy("indice_man").agg(F.count(F.lit(1)).alias("n"))
    return blocks.select("indice_man", "parent_key").join(counts, "indice_man", "left").select(
        "indice_man", "parent_key", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )


COUNT_THEFTS_PER_BLOCK_SQL = """
WITH br AS (SELECT indice_man AS OBJECTID, unnest(geometry) AS ring FROM blocks),
be AS (SELECT OBJECTID, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
       FROM br, range(1, len(ring)) t(i)),
bbox AS (SELECT OBJECTID, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
                min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy FROM be GROUP BY OBJECTID),
pts AS (
  SELECT row_number() OVER () AS rid, latitud AS py, longitud AS px FROM thefts
  WHERE fecha_hecho >= TIMESTAMP '2018-01-01 00:00:00' AND fecha_hecho < TIMESTAMP '2023-01-01 00:00:00'
    AND latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud)
),""" + point_hits_sql("pts", "be", "bbox") + """
SELECT b.indice_man, b.COMUNA || '_' || b.BARRIO AS parent_key, count(h.rid) AS n
FROM blocks b LEFT JOIN hits h ON h.OBJECTID = b.indice_man GROUP BY ALL
"""


def binned_density(spark: SparkSession, root: str, width: float = DENSITY_CELL) -> DataFrame:
    """Incident counts per square cell of ``width`` degrees (no year or bounds filter)."""
    thefts = read_thefts(spark, root).where(usable("latitud") & usable("longitud"))
    return thefts.groupBy(
        F.floor(F.col("longitud") / width).alias("bx"), F.floor(F.col("latitud") / width).alias("by")
    ).agg(F.count(F.lit(1)).alias("n"))


BINNED_DENSITY_SQL = """
SELECT CAST(floor(longitud / 0.01) AS BIGINT) AS bx, CAST(floor(latitud / 0.01) AS BIGINT) AS "by", count(*) AS n
FROM thefts WHERE latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud)
GROUP BY ALL
"""


# --------------------------------------------------------------------------- profiling


def theft_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident with its stolen goods, from one row per good.

    Rows that are equal in all columns count once. Records with the same time, place and victim
    (sex, age and marital status) are one incident; missing values equal each other. The texts
    that the result doesn't show are compared by a 256-bit hash, so that a task which looks for
    equal rows holds short ones.
    """
    places = {c: F.when(~F.isnan(c), F.col(c)) for c in ("latitud", "longitud")}
    thefts = read_thefts(spark, root).withColumns(places)
    own = [*INCIDENT_COLUMNS, "bien", "cantidad"]
    others = F.struct(*[c for c in thefts.columns if c not in own])
    records = thefts.select(*own, F.unhex(F.sha2(F.to_json(others), 256)).alias("others")).distinct()
    goods = F.array_sort(F.collect_set("bien")).alias("goods")
    return records.groupBy(*INCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("n_goods"), goods)


THEFT_INCIDENTS_SQL = """
WITH records AS (
  SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(latitud) THEN latitud END AS latitud, CASE WHEN NOT isnan(longitud) THEN longitud END AS longitud) FROM thefts
)
SELECT fecha_hecho, latitud, longitud, sexo, edad, estado_civil, count(*) AS n_goods,
       coalesce(list_sort(list_distinct(list(bien))), []) AS goods
FROM records GROUP BY ALL
"""


def yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incident rows per calendar year of the event time, whole extract."""
    return read_thefts(spark, root).groupBy(calendar_year("fecha_hecho").alias("anio")).agg(
        F.count(F.lit(1)).alias("n")
    )


YEARLY_COUNTS_SQL = "SELECT CAST(year(fecha_hecho) AS INT) AS anio, count(*) AS n FROM thefts GROUP BY 1"


def _out_of_range(c: str, lo: float, hi: float):
    return F.coalesce(usable(c) & ((F.col(c) < lo) | (F.col(c) > hi)), F.lit(False))


def coordinate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Incident rows with a latitude or longitude outside the city's valid ranges."""
    thefts = read_thefts(spark, root)
    flagged = thefts.select(
        "fecha_hecho",
        "latitud",
        "longitud",
        "codigo_barrio",
        _out_of_range("latitud", *AUDIT_LAT_RANGE).alias("lat_out"),
        _out_of_range("longitud", *AUDIT_LON_RANGE).alias("lon_out"),
    )
    return flagged.where(F.col("lat_out") | F.col("lon_out"))


COORDINATE_AUDIT_SQL = """
SELECT * FROM (
  SELECT fecha_hecho, latitud, longitud, codigo_barrio,
    coalesce(NOT isnan(latitud) AND (latitud < 6.15 OR latitud > 6.38), false) AS lat_out,
    coalesce(NOT isnan(longitud) AND (longitud < -76 OR longitud > -75.4), false) AS lon_out
  FROM thefts
) WHERE lat_out OR lon_out
"""


def uninformative_columns(spark: SparkSession, root: str) -> DataFrame:
    """Extract columns with no, or a single, distinct non-null value."""
    return profiling.uninformative_columns(read_thefts(spark, root))


def _theft_value_sql(name: str, dtype) -> str:
    if dtype.typeName() == "double":
        return f"CASE WHEN NOT isnan({name}) THEN {name} END"
    return name


UNINFORMATIVE_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(DISTINCT {_theft_value_sql(n, t)}) AS n_distinct FROM thefts"
    for n, t in THEFT_COLUMNS
) + ") WHERE n_distinct <= 1"


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and, per column, type and present values of the extract."""
    return profiling.table_summary(read_thefts(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (null, or NaN for doubles) per extract column."""
    return profiling.null_counts(read_thefts(spark, root))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) - count({_theft_value_sql(n, t)}) AS n_missing FROM thefts"
    for n, t in THEFT_COLUMNS
)


def _distinct_value_columns() -> list[str]:
    return [n for n, t in THEFT_COLUMNS if t.typeName() == "string"] + ["edad"]


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Domain of every text column and of age, with null as its own value."""
    return profiling.distinct_values(read_thefts(spark, root), _distinct_value_columns())


DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM thefts GROUP BY 2"
    for c in _distinct_value_columns()
)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ranked frequencies of modality, weapon, sex, marital status and age."""
    return profiling.value_counts(read_thefts(spark, root), VALUE_COUNT_COLUMNS)


VALUE_COUNTS_SQL = """
SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INT) AS rank
FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM thefts WHERE {c} IS NOT NULL GROUP BY 2"
    for c in VALUE_COUNT_COLUMNS
) + ")"


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null values per extract column (exact for small domains)."""
    return profiling.approx_distinct_counts(read_thefts(spark, root))


APPROX_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST(count(DISTINCT {_theft_value_sql(n, t)}) AS DOUBLE) AS n_distinct_approx FROM thefts"
    for n, t in THEFT_COLUMNS
)


# --------------------------------------------------------------------------- cleaning


def clean_incidents(thefts: DataFrame) -> DataFrame:
    """Study years only, the 20 informative columns in extract order, NaN coordinates as null."""
    kept = [n for n, _ in THEFT_COLUMNS if n not in UNINFORMATIVE_THEFT_COLUMNS]
    rows = thefts.where(year_range("fecha_hecho", STUDY_FIRST_YEAR, STUDY_LAST_YEAR))
    return rows.select(
        *[
            F.when(~F.isnan(c), F.col(c)).alias(c) if c in ("latitud", "longitud") else F.col(c)
            for c in kept
        ]
    )


def incident_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Cleans the extract and writes it as pipe-delimited text and as Parquet by year.

    The Parquet copy is partitioned by calendar year, so later jobs filtering on years
    prune whole folders. The returned table is the Parquet copy read back.
    """
    cleaned = clean_incidents(read_thefts(spark, root))
    out = fresh_output(spark, "incident_cleaning")
    write_delimited(cleaned, f"{out}/text", sep="|", header=True)
    write_parquet(cleaned.withColumn("anio", calendar_year("fecha_hecho")), f"{out}/parquet", ["anio"])
    return spark.read.parquet(f"{out}/parquet").select(*cleaned.columns)


INCIDENT_CLEANING_SQL = (
    "SELECT "
    + ", ".join(
        (f"CASE WHEN NOT isnan({n}) THEN {n} END AS {n}" if n in ("latitud", "longitud") else n)
        for n, _ in THEFT_COLUMNS
        if n not in UNINFORMATIVE_THEFT_COLUMNS
    )
    + " FROM thefts WHERE fecha_hecho >= TIMESTAMP '2018-01-01 00:00:00' AND fecha_hecho < TIMESTAMP '2023-01-01 00:00:00'"
)

