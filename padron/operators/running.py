"""Running totals in value order that no single task has to sort.

A window over a whole group sends all of its rows to one task. Here the rows are first dealt
over tasks by ranges of the order column. The totals of each range, a small table, say what comes before
it, so each range is then summed on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.operators.joins import bounded_broadcast
from padron.session import scratch_path

#: Rows that one task sorts, about; smaller groups are summed in one window.
RANGE_ROWS = 1_000_000


def running_totals(df: DataFrame, order: str, sums: Mapping[str, str], by: Sequence[str] = (),
                   rows: int | None = None) -> DataFrame:
    """``df`` with the totals of columns over the rows up to each one, itself included.

    ``sums`` maps new names to the columns to add up. ``order`` must not repeat within a group of ``by``,
    so that the result is determined. A null in ``by`` is a group of its own. ``rows`` defaults to
    ``RANGE_ROWS``.
    """
    rows = rows or RANGE_ROWS
    group = F.struct(*by) if by else F.lit(0)
    df = df.withColumn("_group", group)
    sizes = df.groupBy("_group").count().agg(F.max("count").alias("largest"), F.sum("count").alias("all")).first()

    def up_to(*keys: str, last: str) -> list:
        w = Window.partitionBy(*keys).orderBy(last).rowsBetween(Window.unboundedPreceding, 0)
        return [F.sum(c).over(w).alias(name) for name, c in sums.items()]

    if (sizes["largest"] or 0) <= rows:
        return df.select("*", *up_to("_group", last=order)).drop("_group")
    # Written, because a second run of the range shuffle could cut the ranges elsewhere.
    path = scratch_path(df.sparkSession, "running_totals")
    ranges = -(-sizes["all"] // rows)
    df.repartitionByRange(ranges, "_group", order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = df.sparkSession.read.parquet(path)
    totals = dealt.groupBy("_group", "_range").agg(*(F.sum(c).alias(c) for c in set(sums.values())))
    before = totals.select("_group", "_range", *up_to("_group", last="_range"), *set(sums.values())).select(
        "_group", "_range", *((F.col(name) - F.col(c)).alias(f"_before_{name}") for name, c in sums.items()))
    summed = dealt.select("*", *up_to("_group", "_range", last=order)).join(
        bounded_broadcast(before), ["_group", "_range"])
    return summed.select(*(c for c in df.columns if c != "_group"),
                         *((F.col(name) + F.col(f"_before_{name}")).alias(name) for name in sums))
