"""Declared schemas of the census hierarchy and the survey intake."""

from __future__ import annotations

from pyspark.sql import types as T

_INT = T.IntegerType()
_LONG = T.LongType()
_STR = T.StringType()
_DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMUNAS = _schema(
    ("codigo_comuna", _INT), ("nom_comuna", _STR),
    ("codigo_provincia", _INT), ("codigo_region", _INT),
)

ZONAS = _schema(
    ("zonaloc_ref_id", _INT), ("codigo_comuna", _INT), ("geocodigo", _STR),
    ("area", _INT), ("nom_localidad", _STR),
)

VIVIENDAS = _schema(
    ("vivienda_ref_id", _LONG), ("zonaloc_ref_id", _INT), ("nviv", _INT),
    ("p01", _INT), ("p02", _INT),
)

HOGARES = _schema(
    ("hogar_ref_id", _LONG), ("vivienda_ref_id", _LONG), ("nhogar", _INT),
    ("tipo_hogar", _INT),
)

PERSONAS = _schema(
    ("persona_ref_id", _LONG), ("hogar_ref_id", _LONG), ("personan", _INT),
    ("p07", _INT), ("p08", _INT), ("p09", _INT), ("escolaridad", _INT),
)

SURVEY_SCHEMA = _schema(
    ("folio", _LONG), ("id_persona", _INT), ("version", _INT),
    ("fecha_entrevista", T.DateType()), ("recibido_en", T.TimestampType()),
    ("estrato", _DBL), ("expr", _DBL), ("sexo", _DBL), ("edad", _DBL),
    ("educ", _DBL), ("esc", _DBL), ("e6a", _DBL), ("ytot", _DBL), ("ypc", _DBL),
    ("tot_hog", _DBL), ("oficio", _STR),
)

#: The census tables, from the finest level (persons) up to communes.
CENSUS_SCHEMAS: dict[str, T.StructType] = {
    "personas": PERSONAS,
    "hogares": HOGARES,
    "viviendas": VIVIENDAS,
    "zonas": ZONAS,
    "comunas": COMUNAS,
}

TABLE_SCHEMAS: dict[str, T.StructType] = {**CENSUS_SCHEMAS, "encuesta": SURVEY_SCHEMA}
