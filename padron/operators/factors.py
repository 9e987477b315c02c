"""Categorical columns: levels in ascending value order and 1-based codes.

``level_codes`` and ``with_factor_code`` number any count of levels as a table and apply it by a
join. A model has one column per level, so its levels are gathered with
``factor_levels`` and applied as a literal map inside code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.functions.codes import is_missing
from padron.operators.joins import bounded_broadcast
from padron.operators.running import running_totals


def _present(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is neither null nor NaN."""
    c = F.col(column)
    return df.where(~is_missing(c) if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))
                    else c.isNotNull())


def level_codes(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """``(level, code, count)`` of every level, however many there are."""
    levels = _present(df, column).groupBy(F.col(column).alias("level")).agg(F.count("*").alias(count_name))
    return running_totals(levels.withColumn("_one", F.lit(1)), "level", {"code": "_one"}).select(
        "level", F.col("code").cast("int").alias("code"), count_name)


def with_factor_code(df: DataFrame, column: str, codes: DataFrame, name: str = "code") -> DataFrame:
    """``df`` with the code of each row's level; null where ``codes`` (of ``level_codes``) lacks it."""
    lookup = codes.select(F.col("level").alias("_level"), F.col("code").alias(name))
    return df.join(bounded_broadcast(lookup), df[column] == F.col("_level"), "left").drop("_level")


def factor_levels(df: DataFrame, column: str) -> list:
    """Sorted distinct non-missing values of a column whose levels are model terms."""
    return sorted(r[column] for r in _present(df, column).select(column).distinct().collect())


def factor_code(column: str | Column, levels: Sequence) -> Column:
    """1-based position of the value among ``levels``; other values give null."""
    c = F.col(column) if isinstance(column, str) else column
    if not levels:
        return F.lit(None).cast("int")
    lookup = F.map_from_arrays(F.lit(list(levels)), F.sequence(F.lit(1), F.lit(len(levels))))
    return F.when(c.isNotNull(), lookup[c]).cast("int")


def level_table(df: DataFrame, column: str, levels: Sequence,
                count_name: str = "n") -> DataFrame:
    """``(level, code, count)`` for every level, 0 where ``df`` lacks the level."""
    spark = df.sparkSession
    dtype = df.schema[column].dataType
    schema = T.StructType([T.StructField("level", dtype), T.StructField("code", T.IntegerType())])
    table = spark.createDataFrame([(lv, i + 1) for i, lv in enumerate(levels)], schema)
    counts = (df.where(F.col(column).isin(list(levels)))
              .groupBy(F.col(column).alias("level"))
              .agg(F.count(F.lit(1)).alias(count_name)))
    return (table.join(counts, "level", "left")
            .select("level", "code", F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name)))


def level_label(level) -> str:
    """Text of a level as used in term names: whole numbers without decimals."""
    if isinstance(level, float) and level.is_integer():
        return str(int(level))
    return str(level)
