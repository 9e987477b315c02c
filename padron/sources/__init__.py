"""Readers for the census and survey tables, stored query files and JDBC."""

from padron.sources.tables import (
    SchemaMismatchError,
    census_tables,
    read_table,
    survey_table,
    table_path,
    write_table,
)
from padron.sources.schemas import CENSUS_SCHEMAS, SURVEY_SCHEMA, TABLE_SCHEMAS

__all__ = [
    "CENSUS_SCHEMAS",
    "SURVEY_SCHEMA",
    "TABLE_SCHEMAS",
    "SchemaMismatchError",
    "census_tables",
    "read_table",
    "survey_table",
    "table_path",
    "write_table",
]
