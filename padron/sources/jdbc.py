"""Parallel reads from a relational database, landed as Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.sources.schemas import CENSUS_SCHEMAS


def jdbc_table(spark: SparkSession, url: str, table: str, options: Mapping[str, str],
               partition_column: str | None = None, num_partitions: int = 64) -> DataFrame:
    """Read ``table`` over JDBC, split into ranges of ``partition_column``.

    The bounds are fetched first with a pushed-down ``min``/``max`` query, so
    each of the ``num_partitions`` tasks reads one key range.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if partition_column is None:
        return reader.option("dbtable", table).load()
    bounds = (reader.option("query", f"SELECT min({partition_column}) AS lo, "
                                     f"max({partition_column}) AS hi FROM {table}")
              .load().first())
    if bounds["lo"] is None:
        return reader.option("dbtable", table).load()
    return (reader.option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"]))
            .option("numPartitions", str(num_partitions))
            .load())


def jdbc_query(spark: SparkSession, url: str, query: str, options: Mapping[str, str]) -> DataFrame:
    """The result of ``query`` computed by the database (read by one task)."""
    return spark.read.format("jdbc").option("url", url).option("query", query) \
        .options(**options).load()


def extract_census_tables(spark: SparkSession, url: str, options: Mapping[str, str],
                          out_dir: str, names: Sequence[str] = tuple(CENSUS_SCHEMAS),
                          num_partitions: int = 64) -> dict[str, DataFrame]:
    """Copy the census tables from a database into ``out_dir`` as Parquet.

    Each table is read in key ranges of its first column and cast to its
    declared schema before it is written, so the landed tables read back
    with :func:`padron.sources.tables.census_tables`.
    """
    landed = {}
    for name in names:
        schema = CENSUS_SCHEMAS[name]
        key = schema.fields[0].name
        df = jdbc_table(spark, url, name, options, key, num_partitions)
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        typed.write.mode("overwrite").parquet(path)
        landed[name] = spark.read.parquet(path)
    return landed
