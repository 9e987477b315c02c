"""Exact sample quantiles (type 7 of Hyndman and Fan) that scale.

For sorted values ``x0..x(n-1)`` and probability ``p``, with ``h = (n-1)p``,
the quantile is ``x[floor h] + (h - floor h)(x[ceil h] - x[floor h])``. The
form is exact under ties, which strict ``<`` trims rely on.

Spark's ``percentile`` keeps every distinct value of a group in one buffer,
which does not survive a group holding a third of a large table. Here the
values are first reduced to ``(value, count)`` pairs by a partial aggregate.
Running totals of the counts then say which value holds each wanted rank. Groups of up to
``WINDOW_VALUES`` distinct values are summed in one window each; larger ones are dealt over tasks by
ranges of the value (``operators.running``).

Missing values (null and NaN) are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.operators.joins import bounded_broadcast
from padron.operators.running import running_totals
from padron.session import checkpoint_root

#: A group with at most this many distinct values is ranked in one window task.
WINDOW_VALUES = 200_000


def _valid(value: str) -> Column:
    c = F.col(value)
    return c.isNotNull() & ~F.isnan(c)


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                 weight: str | None = None) -> DataFrame:
    """``(by..., value, c)``: how many rows (or how much weight) each value has."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return (df.where(_valid(value))
            .select(*by, F.col(value).cast("double").alias(value), w.alias("_w"))
            .groupBy(*by, value).agg(F.sum("_w").alias("c")))


def _ranks(n: int, p: float) -> tuple[float, int, int]:
    h = (n - 1) * p
    return h, math.floor(h), math.ceil(h)


def _interpolate(x_lo: float, x_hi: float, h: float, k_lo: int) -> float:
    return x_lo if x_hi == x_lo else x_lo + (h - k_lo) * (x_hi - x_lo)


def global_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     weight: str | None = None) -> tuple[int, dict[float, float | None]]:
    """``(n, {p: quantile})`` over the whole of ``df``.

    Only counts and one value per wanted rank reach the driver.
    """
    vc = value_counts(df, value, weight=weight).persist()
    try:
        head = vc.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).first()
        n = int(head["n"] or 0)
        if n == 0:
            return 0, {p: None for p in probs}
        return n, _picks(vc, value, probs, n, int(head["d"]) <= WINDOW_VALUES)
    finally:
        vc.unpersist()


def _rank_flags(k: int | Column, cum: Column, c: Column) -> Column:
    """The row whose cumulative count range ``[cum - c, cum)`` holds rank ``k``."""
    return ((cum - c) <= k) & (k < cum)


def _picks(vc: DataFrame, value: str, probs: Sequence[float], n: int, few: bool) -> dict[float, float]:
    """Global quantiles; ``few`` says that one task can sort the distinct values."""
    if few:
        w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        ranked = vc.withColumn("_cum", F.sum("c").over(w))
    else:
        ranked = running_totals(vc, value, {"_cum": "c"})
    ranks = sorted({k for p in probs for k in _ranks(n, p)[1:]})
    row = ranked.agg(*[F.max(F.when(_rank_flags(k, F.col("_cum"), F.col("c")), F.col(value)))
                       .alias(f"k{k}") for k in ranks]).first()
    out = {}
    for p in probs:
        h, k_lo, k_hi = _ranks(n, p)
        out[p] = _interpolate(row[f"k{k_lo}"], row[f"k{k_hi}"], h, k_lo)
    return out


def _grouped_picks(vc: DataFrame, value: str, probs: Sequence[float], by: list[str], few: bool) -> DataFrame:
    """Grouped quantiles; ``few`` says that one task can sort the distinct values of any group."""
    if few:
        cum_w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        ranked = (vc.withColumn("_cum", F.sum("c").over(cum_w))
                  .withColumn("n", F.sum("c").over(Window.partitionBy(*by))))
    else:
        # One struct column holds the group, so groups with a null column meet in the join too.
        group = F.struct(*by).alias("_group")
        sizes = vc.groupBy(group).agg(F.sum("c").alias("n"))
        ranked = running_totals(vc, value, {"_cum": "c"}, by).select("*", group).join(bounded_broadcast(sizes), "_group")
    cum, c = F.col("_cum"), F.col("c")
    aggs = [F.first("n").alias("n")]
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        aggs.append(F.max(F.when(_rank_flags(F.floor(h), cum, c), F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(_rank_flags(F.ceil(h), cum, c), F.col(value))).alias(f"_hi{i}"))
    picked = ranked.groupBy(*by).agg(*aggs)
    rows = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        q = F.when(hi == lo, lo).otherwise(lo + (h - F.floor(h)) * (hi - lo))
        rows.append(F.struct(F.lit(float(p)).alias("p"), q.alias("value")))
    return picked.select(*by, F.col("n").cast("long").alias("n"),
                         F.explode(F.array(*rows)).alias("_q")) \
        .select(*by, "_q.p", "_q.value", "n")


def max_distinct_per_group(vc: DataFrame, by: Sequence[str]) -> int:
    """The largest number of distinct values in any group of a value-count table."""
    row = vc.groupBy(*by).agg(F.count(F.lit(1)).alias("d")).agg(F.max("d").alias("m")).first()
    return int(row["m"] or 0)


def grouped_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str], weight: str | None = None,
                      materialize: bool = False) -> DataFrame:
    """``(by..., p, value, n)`` for every group of ``by``; distributed.

    Groups with no valid value are absent. ``materialize`` writes the value
    counts to the checkpoint folder first, so an expensive input (a chain of
    joins) is computed once for the size check and the quantiles.
    """
    by = list(by)
    if not by:
        raise ValueError("grouped_quantiles needs at least one group column; "
                         "use global_quantiles for the whole table")
    vc = value_counts(df, value, by, weight)
    if materialize:
        checkpoint_root(df.sparkSession)
        vc = vc.checkpoint(eager=True)
    return _grouped_picks(vc, value, probs, by, max_distinct_per_group(vc, by) <= WINDOW_VALUES)


def quantile_columns(df: DataFrame, value: str, named: Mapping[str, float],
                     by: Sequence[str], weight: str | None = None,
                     materialize: bool = False) -> DataFrame:
    """One row per group with a column per named probability, plus ``n``."""
    long = grouped_quantiles(df, value, list(named.values()), by, weight,
                             materialize=materialize)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(name)
            for name, p in named.items()]
    return long.groupBy(*by).agg(F.max("n").alias("n"), *aggs)


def quantile_table(df: DataFrame, value: str, probs: Sequence[float],
                   weight: str | None = None) -> DataFrame:
    """``(p, value, n)`` over the whole table, one row per probability."""
    n, qs = global_quantiles(df, value, probs, weight)
    schema = T.StructType([T.StructField("p", T.DoubleType()),
                           T.StructField("value", T.DoubleType()),
                           T.StructField("n", T.LongType())])
    rows = [(float(p), None if qs[p] is None else float(qs[p]), n) for p in probs]
    return df.sparkSession.createDataFrame(rows, schema)


def quantile_trim(df: DataFrame, value: str, p: float) -> tuple[DataFrame, float | None]:
    """Rows of ``df`` strictly below the ``p`` quantile of ``value``, and that cut.

    Ties at the cut are dropped, so a constant column trims to nothing. The
    cut is a literal in the returned plan, so it reaches the Parquet scan as a
    pushed filter.
    """
    _, qs = global_quantiles(df, value, [p])
    cut = qs[p]
    if cut is None:
        return df.where(F.lit(False)), None
    return df.where(F.col(value) < F.lit(cut)), cut
