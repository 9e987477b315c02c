"""Pearson correlations and the orderings used to present them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _varies(x: str) -> Column:
    """Whether the column has two values; a variance merged from parts may miss 0 by rounding."""
    return F.min(x) < F.max(x)


def _pearson(x: str, y: str) -> Column:
    """covar_samp / (sd_x sd_y); null when either column is constant or n < 2."""
    return F.when(_varies(x) & _varies(y),
                  F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))


def _diagonal(x: str) -> Column:
    """1 from two rows on, for a constant column too."""
    return F.when(F.count(x) > 1, F.lit(1.0))


def correlation_matrix(df: DataFrame, columns: Sequence[str],
                       by: Sequence[str] = ()) -> DataFrame:
    """Full Pearson matrix in long form ``(by..., var_x, var_y, r)``.

    One aggregation computes every pair (partial aggregates are merged
    across tasks); the matrix is symmetric and its diagonal is 1, or null with
    fewer than two rows. Rows with a missing value in any column are skipped
    by the caller's cleaning, not here.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            r = _diagonal(a) if i == j else _pearson(a, b)
            aggs.append(r.alias(f"_r_{i}_{j}"))
    wide = df.groupBy(*by).agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"),
                 F.col(f"_r_{min(i, j)}_{max(i, j)}").alias("r"))
        for i, a in enumerate(cols) for j, b in enumerate(cols)])
    return wide.select(*by, F.explode(pairs).alias("_p")).select(*by, "_p.*")


def target_correlations(df: DataFrame, target: str, columns: Sequence[str],
                        by: Sequence[str] = ()) -> DataFrame:
    """``(by..., variable, n, r)``: correlation of each column with ``target``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [_pearson(target, c).alias(f"_r_{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(*by).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"_r_{i}").alias("r"))
                      for i, c in enumerate(columns)])
    return wide.select(*by, "n", F.explode(pairs).alias("_p")).select(*by, "_p.variable", "n", "_p.r")


def rank_by_magnitude(df: DataFrame, value: str, order: Sequence[str],
                      item: str = "variable", descending: bool = True,
                      rank_name: str = "rank") -> DataFrame:
    """Number rows by |value| (descending by default), ties in ``order``, nulls last.

    Meant for short lists such as the predictors of one model; the window
    has no partition key.
    """
    position = F.create_map(*[x for i, name in enumerate(order) for x in (F.lit(name), F.lit(i))])
    magnitude = F.abs(F.col(value))
    key = magnitude.desc_nulls_last() if descending else magnitude.asc_nulls_last()
    w = Window.orderBy(key, position[F.col(item)])
    return df.withColumn(rank_name, F.row_number().over(w))
