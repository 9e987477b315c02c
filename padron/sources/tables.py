"""Reading and writing tables with declared schemas.

Tables are stored as Parquet, one dataset per table named ``<table>.parquet``
under a data folder. A read compares the stored schema with the declared one
before any data is scanned, so a file of the wrong shape fails the job with
the table's name instead of yielding silent nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from padron.sources.schemas import CENSUS_SCHEMAS, SURVEY_SCHEMA, TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, path: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table at ``path`` and check it against ``schema``.

    ``schema`` defaults to the declared schema of table ``name``. Column
    names, order and types must match; nullability is not compared.
    """
    declared = schema if schema is not None else TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    if _describe(df.schema) != _describe(declared):
        raise SchemaMismatchError(
            f"table {name!r} at {path} has columns {_describe(df.schema)}, "
            f"expected {_describe(declared)}")
    return df


def census_tables(spark: SparkSession, data_dir: str,
                  names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The census tables found in ``data_dir``, each schema-checked."""
    wanted = list(names) if names is not None else list(CENSUS_SCHEMAS)
    return {n: read_table(spark, table_path(data_dir, n), n, CENSUS_SCHEMAS[n])
            for n in wanted}


def survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey intake table ``encuesta`` of ``data_dir``, schema-checked."""
    return read_table(spark, table_path(data_dir, "encuesta"), "encuesta", SURVEY_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier run) and read it back.

    A partitioned write is preceded by Spark's ``rebalance`` hint on the
    partition columns: rows are shuffled so each task writes files for few
    partition values (instead of one file per value per input split), and
    adaptive execution splits a partition value that holds a large share of
    the rows over several tasks and merges small ones.

    Reading back returns a DataFrame whose lineage starts at the written
    files, so later actions do not recompute the job.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
