"""Column names, explicit schemas and feature roles shared by all jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BRANDS = (1, 2, 3, 4, 5)
NO_BRAND = 0
BRAND_CODES = (NO_BRAND, *BRANDS)
PRICE_COLUMNS = tuple(f"precio_marca_{brand}" for brand in BRANDS)
PROMO_COLUMNS = tuple(f"promo_marca_{brand}" for brand in BRANDS)

DEMOGRAPHICS = (
    "genero",
    "estado_civil",
    "edad",
    "nivel_educacion",
    "ingreso_anual",
    "ocupacion",
)
CATEGORIES = ("genero", "estado_civil", "nivel_educacion", "ocupacion", "id_marca_mode")

VISIT_SCHEMA = make_schema(
    visit_seq=LONG,
    id=LONG,
    dia_visita=INT,
    incidencia_compra=INT,
    id_marca=INT,
    cantidad=INT,
    ultima_marca_comprada=INT,
    ultima_cantidad_comprada=INT,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
    **dict.fromkeys(PROMO_COLUMNS, INT),
    genero=INT,
    estado_civil=INT,
    edad=INT,
    nivel_educacion=INT,
    ingreso_anual=LONG,
    ocupacion=INT,
    tamanio_ciudad=INT,
)
FEED_SCHEMA = StructType(
    [*make_schema(delivery_id=LONG, received_at=TIMESTAMP), *VISIT_SCHEMA]
)
LINE_SCHEMA = make_schema(line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING)
REQUEST_SCHEMA = make_schema(
    request_id=LONG, received_at=TIMESTAMP, endpoint=STRING, request_body=STRING
)

# Profile columns used as segmentation features, in model order, mapped to their scaling method.
SEGMENT_ROLES = {
    "edad": "normalize",
    "ingreso_anual": "robust",
    "total_dia_min": "robust",
    "total_dia_median": "robust",
    "total_dia_sum": "robust",
    "dias_ult_visita_max": "robust",
    "dias_ult_visita_median": "standard",
    "dias_ult_compra_max": "robust",
    "dias_ult_compra_median": "robust",
    "dias_ult_promo_median": "robust",
    "dias_ult_compra_full_max": "robust",
    "dias_ult_compra_full_median": "robust",
    "precio_compra_max": "impute",
    "precio_compra_min": "impute",
    "precio_compra_median": "impute",
    "ratio_promo": "impute",
}
SEGMENT_FEATURES = tuple(SEGMENT_ROLES)
