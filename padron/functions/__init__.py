"""Column expressions shared by the jobs."""

from padron.functions.codes import (
    code_prefix,
    commune_code,
    is_missing,
    to_double,
    to_integer,
)

__all__ = ["code_prefix", "commune_code", "is_missing", "to_double", "to_integer"]
