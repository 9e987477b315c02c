"""Small helpers for assembling result tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def merge_by_key(key: Sequence[str], frames: Sequence[DataFrame]) -> DataFrame:
    """Combine frames that share ``key`` but carry different value columns.

    Each frame holds at most one row per key. Missing columns are filled with
    nulls, the frames are unioned and one aggregation keeps each key's
    non-null values, so aggregates computed separately end up in one row
    without a cross join.
    """
    value_cols: list[str] = []
    types: dict[str, str] = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name not in key and field.name not in types:
                value_cols.append(field.name)
                types[field.name] = field.dataType.simpleString()
    padded = [f.select(*key, *[(F.col(c) if c in f.columns else F.lit(None).cast(types[c])).alias(c)
                               for c in value_cols]) for f in frames]
    return union_all(padded).groupBy(*key).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in value_cols])


def every_key(df: DataFrame, key: str, values: Sequence[str], zero: Sequence[str] = ()) -> DataFrame:
    """One row for each of ``values``; those that ``df`` lacks have nulls, or 0 in the columns ``zero``."""
    keys = df.sparkSession.createDataFrame([(v,) for v in values], f"{key} string")
    return keys.join(df, key, "left").fillna(0, subset=list(zero)).select(df.columns)
