"""Places branch: landed nearby-places pages to a validated, deduplicated place table.

Pages are parsed with ``from_json`` against an explicit schema (a null or truncated
body parses to nulls), results are exploded with their position, and every page
contributes once, middle and retried pages included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import strip_ws, usable
from zonalytics.operators.nearest import k_nearest
from zonalytics.operators.shapes import area_and_centroid
from zonalytics.operators.spatial import locate_points
from zonalytics.plans.common import read_zones, zone_index
from zonalytics.schema import PLACE_TYPE_FEATURES, PLACE_TYPES
from zonalytics.session import fresh_output
from zonalytics.sources.tables import read_table, write_parquet

PAGE_SCHEMA = (
    "status string, next_page_token string, results array<struct<name string, vicinity string, "
    "place_id string, types array<string>, business_status string, "
    "geometry struct<location struct<lat double, lng double>>>>"
)
# Requests allowed per month by the places service.
REQUEST_BUDGET = 9000
NEAREST_K = 20
SRID_DEGREES = 4326


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``parsed`` (the body against the page schema) and ``status`` ('FAILED' if unparsable)."""
    parsed = pages.withColumn("parsed", F.from_json("body", PAGE_SCHEMA))
    return parsed.withColumn("status", F.coalesce(F.col("parsed.status"), F.lit("FAILED")))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per returned place of every OK page, with its 0-based position."""
    ok = parse_pages(pages).where(F.col("parsed.status") == "OK")
    exploded = ok.select(
        "fetch_id",
        "run_id",
        "zone_code",
        strip_ws(F.col("place_type")).alias("place_type"),
        "page",
        "fetched_at",
        F.posexplode("parsed.results").alias("result_pos", "r"),
    )
    return exploded.select(
        "fetch_id",
        F.col("result_pos").cast("int").alias("result_pos"),
        "run_id",
        "zone_code",
        "place_type",
        "page",
        "fetched_at",
        F.col("r.geometry.location.lat").alias("latitud"),
        F.col("r.geometry.location.lng").alias("longitud"),
        F.col("r.name").alias("nombre"),
        F.col("r.vicinity").alias("direccion"),
    )


def flatten_place_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages to one row per returned place."""
    return flatten_pages(read_table(spark, root, "place_pages"))


FLATTEN_PLACE_PAGES_SQL = r"""
WITH ok AS (
  SELECT * FROM place_pages
  WHERE body IS NOT NULL AND json_valid(body) AND json_extract_string(body, '$.status') = 'OK'
),
res AS (
  SELECT ok.*, unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS i FROM ok
)
SELECT fetch_id, CAST(i AS INT) AS result_pos, run_id, zone_code,
  regexp_replace(place_type, '^\s+|\s+$', '', 'g') AS place_type, page, fetched_at,
  CAST(json_extract(body, '$.results[' || i || '].geometry.location.lat') AS DOUBLE) AS latitud,
  CAST(json_extract(body, '$.results[' || i || '].geometry.location.lng') AS DOUBLE) AS longitud,
  json_extract_string(body, '$.results[' || i || '].name') AS nombre,
  json_extract_string(body, '$.results[' || i || '].vicinity') AS direccion
FROM res
"""


def audit_responses(pages: DataFrame, budget: int = REQUEST_BUDGET) -> DataFrame:
    """Per fetch run: requests, OK, empty, failed and lost pages; totals against the budget.

    A page is lost when the last attempt of its (zone, type, page) request did not
    succeed. One aggregation per run plus one table-wide count.
    """
    st = parse_pages(pages).select("run_id", "zone_code", "place_type", "page", "attempt", "status")
    good = F.col("status").isin("OK", "ZERO_RESULTS")
    per_run = st.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "OK").alias("n_ok"),
        F.count_if(F.col("status") == "ZERO_RESULTS").alias("n_zero_results"),
        F.count_if(~good).alias("n_failed"),
    )
    last = st.groupBy("run_id", "zone_code", "place_type", "page").agg(
        F.max_by("status", "attempt").alias("last_status")
    )
    lost = last.groupBy("run_id").agg(F.count_if(~F.col("last_status").isin("OK", "ZERO_RESULTS")).alias("n_lost"))
    total = st.agg(F.count(F.lit(1)).alias("total_requests")).withColumn("_k", F.lit(1))
    return (
        per_run.join(lost, "run_id")
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select(
            "run_id",
            "n_requests",
            "n_ok",
            "n_zero_results",
            "n_failed",
            "n_lost",
            "total_requests",
            (F.col("total_requests") > budget).alias("over_budget"),
        )
    )


def response_audit(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded, empty, failed and lost requests per fetch run against the 9,000 budget."""
    return audit_responses(read_table(spark, root, "place_pages"))


RESPONSE_AUDIT_SQL = """
WITH st AS (
  SELECT run_id, zone_code, place_type, page, attempt,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN coalesce(json_extract_string(body, '$.status'), 'FAILED')
         ELSE 'FAILED' END AS status
  FROM place_pages
),
lastp AS (
  SELECT run_id, arg_max(status, attempt) AS last_status FROM st GROUP BY run_id, zone_code, place_type, page
),
lost AS (SELECT run_id, count_if(last_status NOT IN ('OK', 'ZERO_RESULTS')) AS n_lost FROM lastp GROUP BY run_id)
SELECT s.run_id, count(*) AS n_requests, count_if(status = 'OK') AS n_ok, count_if(status = 'ZERO_RESULTS') AS n_zero_results,
  count_if(status NOT IN ('OK', 'ZERO_RESULTS')) AS n_failed, any_value(l.n_lost) AS n_lost,
  (SELECT count(*) FROM place_pages) AS total_requests, (SELECT count(*) FROM place_pages) > 9000 AS over_budget
FROM st s JOIN lost l USING (run_id) GROUP BY s.run_id
"""


def vocabulary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in PLACE_TYPES], "trimmed string")


def validate_types(pages: DataFrame) -> DataFrame:
    """Each distinct requested type: trimmed form, whether it is queried, pages asking for it."""
    spark = pages.sparkSession
    per_type = pages.groupBy("place_type").agg(F.count(F.lit(1)).alias("n_pages")).withColumn(
        "trimmed", strip_ws(F.col("place_type"))
    )
    vocab = vocabulary(spark).withColumn("valid", F.lit(True))
    return per_type.join(F.broadcast(vocab), "trimmed", "left").select(
        "place_type", "trimmed", F.coalesce(F.col("valid"), F.lit(False)).alias("valid"), "n_pages"
    )


def validate_place_types(spark: SparkSession, root: str) -> DataFrame:
    """Requested place types checked against the 24 queried types after trimming."""
    return validate_types(read_table(spark, root, "place_pages"))


VALIDATE_PLACE_TYPES_SQL = r"""
SELECT place_type, regexp_replace(place_type, '^\s+|\s+$', '', 'g') AS trimmed,
  regexp_replace(place_type, '^\s+|\s+$', '', 'g') IN (""" + ", ".join(f"'{t}'" for t in PLACE_TYPES) + r""") AS valid,
  count(*) AS n_pages
FROM place_pages GROUP BY place_type
"""


def dedupe_places(flat: DataFrame) -> DataFrame:
    """First row of each (latitud, longitud, nombre, direccion), by fetch time then ids.

    A grouped ``min`` over an ordered struct: partial aggregation collapses repeats on
    the map side, so a place returned millions of times never lands whole in one task.
    """
    firsts = flat.groupBy("latitud", "longitud", "nombre", "direccion").agg(
        F.min(F.struct("fetched_at", "fetch_id", "result_pos", F.col("place_type").alias("tipo"))).alias("first")
    )
    return firsts.select(
        "first.fetch_id", "first.result_pos", "latitud", "longitud", "nombre", "direccion", "first.tipo"
    )


def place_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Each place once, by position, name and address, ignoring its type."""
    return dedupe_places(flatten_place_pages(spark, root))


PLACE_DEDUPE_SQL = (
    "WITH flat AS ("
    + FLATTEN_PLACE_PAGES_SQL
    + """)
SELECT fetch_id, result_pos, latitud, longitud, nombre, direccion, place_type AS tipo FROM (
  SELECT *, row_number() OVER (PARTITION BY latitud, longitud, nombre, direccion
                               ORDER BY fetched_at, fetch_id, result_pos) AS rn FROM flat
) WHERE rn = 1
"""
)


def enrich_places(pages: DataFrame) -> DataFrame:
    deduped = dedupe_places(flatten_pages(pages))
    vocab = vocabulary(pages.sparkSession).withColumnRenamed("trimmed", "tipo")
    return deduped.join(F.broadcast(vocab), "tipo", "left_semi").where(usable("latitud") & usable("longitud")).select(
        "fetch_id", "result_pos", "latitud", "longitud", "nombre", "direccion", "tipo"
    )


def place_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages to the validated, deduplicated place table with point coordinates.

    Writes: pages whose body does not parse, requests of an invalid type, the response
    audit, and the place table as points with their coordinate system. Returns the
    place table read back.
    """
    pages = read_table(spark, root, "place_pages")
    out = fresh_output(spark, "place_enrichment")
    parsed = parse_pages(pages)
    write_parquet(parsed.where(F.col("parsed").isNull() | F.col("parsed.status").isNull()).drop("parsed", "status"), f"{out}/quarantine_unparsed")
    invalid = validate_types(pages).where(~F.col("valid")).select("place_type")
    write_parquet(pages.join(F.broadcast(invalid), "place_type", "left_semi"), f"{out}/quarantine_invalid_type")
    write_parquet(audit_responses(pages), f"{out}/response_audit")
    places = enrich_places(pages).withColumn("srid", F.lit(SRID_DEGREES))
    write_parquet(places, f"{out}/places")
    return spark.read.parquet(f"{out}/places").drop("srid")


PLACE_ENRICHMENT_SQL = (
    "WITH d AS ("
    + PLACE_DEDUPE_SQL
    + ") SELECT * FROM d WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT isnan(latitud) AND NOT isnan(longitud) AND tipo IN ("
    + ", ".join(f"'{t}'" for t in PLACE_TYPES)
    + ")"
)


def zone_place_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, known places of each queried type inside it (null when none)."""
    places = enrich_places(read_table(spark, root, "place_pages"))
    zones = read_zones(spark, root)
    located = locate_points(places.select("tipo", "latitud", "longitud"), zone_index(zones), "longitud", "latitud")
    wide = located.groupBy("OBJECTID").pivot("tipo", PLACE_TYPES).agg(F.count(F.lit(1)))
    return zones.select("OBJECTID").join(wide, "OBJECTID", "left").select(
        "OBJECTID", *[F.col(t).cast("long").alias(f) for t, f in PLACE_TYPE_FEATURES]
    )


def nearest_places(spark: SparkSession, root: str, k: int = NEAREST_K) -> DataFrame:
    """For each zone centroid and queried type, the ``k`` nearest known places of that type."""
    zones = read_table(spark, root, "zones")
    centroids = area_and_centroid(zones).select("OBJECTID", F.col("cy").alias("qlat"), F.col("cx").alias("qlon"))
    queries = centroids.withColumn("tipo", F.explode(F.array(*[F.lit(t) for t in PLACE_TYPES])))
    candidates = enrich_places(read_table(spark, root, "place_pages")).select(
        "tipo", "fetch_id", "result_pos", F.col("latitud").alias("clat"), F.col("longitud").alias("clon")
    )
    near = k_nearest(queries, candidates, k, "tipo", "OBJECTID", ["fetch_id", "result_pos"])
    return near.select("OBJECTID", "tipo", "rank", "fetch_id", "result_pos", "distance_m")
