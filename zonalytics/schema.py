"""Column lists, vocabularies and explicit schemas of the raw inputs and the feature contract."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Incident extract: the 36 columns in extract order with their types.
THEFT_COLUMNS: list[tuple[str, object]] = [
    ("fecha_hecho", TimestampNTZType()),
    ("cantidad", DoubleType()),
    ("latitud", DoubleType()),
    ("longitud", DoubleType()),
    ("sexo", StringType()),
    ("edad", IntegerType()),
    ("estado_civil", StringType()),
    ("grupo_actor", StringType()),
    ("actividad_delictiva", StringType()),
    ("parentesco", StringType()),
    ("ocupacion", StringType()),
    ("discapacidad", StringType()),
    ("grupo_especial", StringType()),
    ("medio_transporte", StringType()),
    ("nivel_academico", StringType()),
    ("testigo", StringType()),
    ("conducta", StringType()),
    ("modalidad", StringType()),
    ("caracterizacion", StringType()),
    ("conducta_especial", StringType()),
    ("arma_medio", StringType()),
    ("articulo_penal", StringType()),
    ("categoria_penal", StringType()),
    ("nombre_barrio", StringType()),
    ("codigo_barrio", StringType()),
    ("codigo_comuna", StringType()),
    ("lugar", StringType()),
    ("sede_receptora", StringType()),
    ("bien", StringType()),
    ("categoria_bien", StringType()),
    ("grupo_bien", StringType()),
    ("modelo", StringType()),
    ("color", StringType()),
    ("permiso", StringType()),
    ("unidad_medida", StringType()),
    ("fecha_ingestion", StringType()),
]
THEFT_SCHEMA = StructType([StructField(n, t, True) for n, t in THEFT_COLUMNS])

# Extract columns that carry no information and are dropped by the cleaning job.
UNINFORMATIVE_THEFT_COLUMNS = [
    "cantidad", "grupo_actor", "actividad_delictiva", "parentesco", "ocupacion",
    "discapacidad", "grupo_especial", "nivel_academico", "testigo", "conducta",
    "caracterizacion", "articulo_penal", "categoria_penal", "permiso", "unidad_medida",
    "fecha_ingestion",
]

# Categories profiled by value frequency.
VALUE_COUNT_COLUMNS = ["modalidad", "arma_medio", "sexo", "estado_civil", "edad"]

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RINGS = ArrayType(ArrayType(POINT))
PATH = ArrayType(POINT)

ZONE_SCHEMA = StructType([
    StructField("OBJECTID", LongType()),
    StructField("CODIGO", StringType()),
    StructField("COMUNA", StringType()),
    StructField("BARRIO", StringType()),
    StructField("NOMBRE_BAR", StringType()),
    StructField("SECTOR", StringType()),
    StructField("INDICADOR_", StringType()),
    StructField("NOMBRE_COM", StringType()),
    StructField("geometry", RINGS),
])

# Rural district codes, left out of the city-proper zone dimension.
RURAL_COMUNAS = ["50", "60", "70", "80", "90"]

# The 24 city asset point layers, in feature-table order; each gives column nro_<layer>.
POINT_LAYERS = [
    "venteros", "sit_turisticos", "centros_salud", "postes_alumb", "paraderos_bus",
    "inst_educ", "hoteles", "esc_deportivos", "centrocomercial", "camaras", "bibliotecas",
    "acopios_taxi", "arboles", "cam_ars", "cam_fotodeteccion", "semaforos",
    "estaciones_metro", "hacienda_servicios", "hacienda_comercio", "hacienda_industria",
    "hacienda_financiero", "hacienda_trat_especial", "paraderos_tpublico", "centros_residuos",
]
POINT_LAYER_FEATURES = [f"nro_{layer}" for layer in POINT_LAYERS]

# The 24 queried place types, in feature-table order, with the feature column each one fills.
PLACE_TYPE_FEATURES = [
    ("pharmacy", "nro_farmacias"),
    ("furniture_store", "nro_muebles_tienda"),
    ("police", "nro_cent_policiales"),
    ("gas_station", "nro_est_gasolina"),
    ("atm", "nro_cajeros"),
    ("gym", "nro_acond_fisico"),
    ("bank", "nro_enti_bancarias"),
    ("restaurant", "nro_restaurantes"),
    ("bar", "nro_bares"),
    ("rv_park", "nro_parqueaderos"),
    ("jewelry_store", "nro_tiend_joyeria"),
    ("shoe_store", "nro_tiend_tenis"),
    ("shopping_mall", "nro_mall_comerciales"),
    ("cafe", "nro_cafes"),
    ("liquor_store", "nro_licorerias"),
    ("store", "nro_tiend_varias"),
    ("supermarket", "nro_supermercados"),
    ("casino", "nro_casinos"),
    ("lodging", "nro_hoteles_hosta"),
    ("church", "nro_iglesias"),
    ("clothing_store", "nro_tiend_ropa"),
    ("veterinary_care", "nro_cent_mascotas"),
    ("night_club", "nro_entre_nocturno"),
    ("doctor", "nro_centros_medicos"),
]
PLACE_TYPES = [t for t, _ in PLACE_TYPE_FEATURES]
PLACE_FEATURES = [f for _, f in PLACE_TYPE_FEATURES]

# Line layers and the feature column counting each within the corridor radius.
LINE_LAYER_FEATURES = [
    ("ciclorruta", "nro_rutas_ciclismo"),
    ("ruta_bus", "nro_rutas_buses"),
    ("quebrada", "nro_quebradas"),
]
LINE_LAYERS = [layer for layer, _ in LINE_LAYER_FEATURES]
LINE_FEATURES = [f for _, f in LINE_LAYER_FEATURES]

# The 52 count features of the zone feature table, in table order.
COUNT_FEATURES = POINT_LAYER_FEATURES + ["nro_predios"] + PLACE_FEATURES + LINE_FEATURES
# Model inputs: the counts, then the zone category.
MODEL_FEATURES = COUNT_FEATURES + ["categorizacion"]
LABEL = "nro_casos"

# The 59-column typed contract of the landed zone feature files: (name, kind).
# kind is 'int' (truncated decimal), 'dec' (decimal(38,2)), 'text' or 'date' (dd-MM-yyyy).
FEATURE_CONTRACT: list[tuple[str, str]] = (
    [("comuna", "int"), ("barrio", "int"), ("shape__are", "dec"), ("nro_casos", "int")]
    + [(c, "dec") for c in POINT_LAYER_FEATURES]
    + [("nro_predios", "int")]
    + [(c, "dec") for c in PLACE_FEATURES]
    + [(c, "dec") for c in LINE_FEATURES]
    + [("geometry", "text"), ("categorizacion", "int"), ("ingest_time", "date")]
)
FEATURE_CONTRACT_COLUMNS = [c for c, _ in FEATURE_CONTRACT]

# Columns the staged lake ETL drops: identifiers, area and geometry.
STAGED_DROP_COLUMNS = ["comuna", "barrio", "shape__are", "geometry"]

# Radius of the mean Earth sphere, metres, used for great-circle distances.
EARTH_RADIUS_M = 6371008.8
# Metres per degree used by the corridor distance on both axes.
METRES_PER_DEGREE = 110600.0
