"""Distribution summaries: numeric summary, histograms, boxplots, densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.functions.codes import is_missing
from padron.operators.frames import every_key
from padron.operators.joins import bounded_broadcast
from padron.operators.quantiles import quantile_columns
from padron.session import share_library

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def stack_columns(df: DataFrame, columns: Sequence[str], name: str = "variable",
                  value: str = "value") -> DataFrame:
    """Long form ``(variable, value)`` with one row per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                      for c in columns])
    return df.select(F.explode(pairs).alias("_kv")).select("_kv.*")


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min, type 7 quartiles, mean, max and the count of missing values.

    An empty table gives every column a row of nulls with no missing values.

    The columns are stacked into one long table, so all of them share one
    distributed quantile plan.
    """
    long = stack_columns(df, columns)
    valid = ~is_missing("value")
    basic = long.groupBy("variable").agg(
        F.min(F.when(valid, F.col("value"))).alias("min"),
        F.avg(F.when(valid, F.col("value"))).alias("mean"),
        F.max(F.when(valid, F.col("value"))).alias("max"),
        F.count_if(~valid).alias("n_missing"))
    quarts = quantile_columns(long, "value", QUARTILES, ["variable"]).drop("n")
    summary = (basic.join(quarts, "variable", "left")
               .select("variable", "min", "q1", "median", "mean", "q3", "max", "n_missing"))
    return every_key(summary, "variable", columns, zero=["n_missing"])


def histogram(df: DataFrame, value: str, bins: int, weight: str | None = None) -> DataFrame:
    """Equal-width bins, the first centred on the minimum; empty bins kept.

    With ``w = (max - min) / (bins - 1)``, bin ``k`` covers
    ``(min + (k - 0.5)w, min + (k + 0.5)w]``; a value on an edge falls in the
    lower bin. A constant column gives one bin of width 0.1. The minimum and
    maximum are two numbers gathered before the binning pass.
    """
    spark = df.sparkSession
    c = F.col(value).cast("double")
    valid = df.where(F.col(value).isNotNull() & ~F.isnan(c))
    w_col = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    stats = valid.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    schema = "bin int, lower double, upper double, n long"
    if stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if hi == lo:
        n = valid.agg(F.sum(w_col).alias("n")).first()["n"]
        return spark.createDataFrame([(0, lo - 0.05, lo + 0.05, int(n))], schema)
    width = (hi - lo) / (bins - 1)
    k = F.ceil((c - F.lit(lo)) / F.lit(width) - F.lit(0.5) - F.lit(1e-8))
    k = F.least(F.greatest(k, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = valid.groupBy(k.alias("bin")).agg(F.sum(w_col).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 0.5) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 0.5) * F.lit(width)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def boxplot_fences(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per group: n, quartiles and the Tukey fences at 1.5 IQR."""
    q = quantile_columns(df, value, QUARTILES, [group])
    iqr = F.col("q3") - F.col("q1")
    return q.select(group, "n", "q1", "median", "q3",
                    (F.col("q1") - 1.5 * iqr).alias("fence_low"),
                    (F.col("q3") + 1.5 * iqr).alias("fence_high"))


def materialized_fences(df: DataFrame, value: str, group: str) -> DataFrame:
    """:func:`boxplot_fences`, computed once and broadcast when checked small."""
    return bounded_broadcast(boxplot_fences(df, value, group), materialize=True)


def _with_fences(df: DataFrame, value: str, group: str,
                 fences: DataFrame | None = None) -> DataFrame:
    if fences is None:
        fences = materialized_fences(df, value, group)
    return df.where(~is_missing(value)).join(fences, group)


def _outside(value: str):
    v = F.col(value)
    return (v < F.col("fence_low")) | (v > F.col("fence_high"))


def boxplot_stats(df: DataFrame, value: str, group: str,
                  fences: DataFrame | None = None) -> DataFrame:
    """Per group: n, whiskers, quartiles and the number of outliers.

    Whiskers are the extreme non-outliers, never ending inside the box.
    ``fences`` may pass in :func:`materialized_fences` shared with
    :func:`boxplot_outliers`.
    """
    rows = _with_fences(df, value, group, fences)
    out = _outside(value)
    v = F.col(value)
    agg = rows.groupBy(group).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(~out, v)).alias("_wlo"), F.max(F.when(~out, v)).alias("_whi"),
        F.count_if(out).alias("n_outliers"))
    return agg.select(F.col(group).alias("group"), F.col("n").cast("long").alias("n"),
                      F.least("_wlo", "q1").alias("whisker_low"), "q1", "median", "q3",
                      F.greatest("_whi", "q3").alias("whisker_high"), "n_outliers")


def boxplot_outliers(df: DataFrame, value: str, group: str,
                     fences: DataFrame | None = None) -> DataFrame:
    """Input rows strictly outside their group's fences; the result stays distributed."""
    rows = _with_fences(df, value, group, fences)
    return rows.where(_outside(value)).select(*df.columns)


# Standard normal density constant 1 / sqrt(2 pi).
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
# Distinct values whose kernel terms are evaluated together in one NumPy block
# (block of 2048 values x 512 points = 8 MB of doubles).
_KERNEL_BLOCK = 2048


def silverman_bandwidths(df: DataFrame, value: str, group: str,
                         quartiles: DataFrame | None = None) -> DataFrame:
    """Per group of two or more rows: ``n`` and Silverman's rule-of-thumb bandwidth.

    ``h = 0.9 min(sd, IQR/1.34) n^(-1/5)``; if that minimum is 0 the sd is
    used, then the absolute value of the (then constant) data, then 1.
    ``quartiles`` may supply the per-group ``q1`` and ``q3`` of ``value``
    already computed (the boxplot fences hold them).
    """
    v = F.col(value)
    rows = df.where(~is_missing(value))
    moments = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                      F.when(F.min(v) == F.max(v), 0.0)
                                      .otherwise(F.stddev_samp(v)).alias("sd"),
                                      F.max(F.abs(v)).alias("absx"))
    if quartiles is None:
        quartiles = quantile_columns(rows, value, {"q1": 0.25, "q3": 0.75}, [group])
    q = quartiles.select(group, "q1", "q3")
    lo = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    lo = (F.when(lo != 0, lo).when(F.col("sd") != 0, F.col("sd"))
          .when(F.col("absx") != 0, F.col("absx")).otherwise(F.lit(1.0)))
    return (moments.where(F.col("n") >= 2).join(q, group)
            .select(group, "n", (0.9 * lo * F.pow(F.col("n"), -0.2)).alias("bandwidth")))


def _kernel_sums(vc: DataFrame, value: str, group: str, lo: float, step: float,
                 points: int) -> DataFrame:
    """``(group, point, _s)``: the kernel terms of all values summed per grid point.

    Each task evaluates its ``(group, value, c, bandwidth)`` rows against the
    whole grid in NumPy blocks and emits one partial sum per group and point;
    Spark then adds the partial sums per ``(group, point)``. A task's output is
    bounded by its groups times the grid, whatever the number of values.
    """
    share_library(vc.sparkSession)
    grid_schema = T.StructType([vc.schema[group], T.StructField("point", T.IntegerType()),
                                T.StructField("_s", T.DoubleType())])

    def partial_sums(batches):
        grid = lo + np.arange(points, dtype="float64") * step
        sums: dict = {}
        for pdf in batches:
            for key, part in pdf.groupby(group, sort=False, dropna=False):
                v = part[value].to_numpy("float64")
                c = part["c"].to_numpy("float64")
                h = part["bandwidth"].to_numpy("float64")
                acc = sums.setdefault(None if pd.isna(key) else key, np.zeros(points))
                for i in range(0, len(v), _KERNEL_BLOCK):
                    j = slice(i, i + _KERNEL_BLOCK)
                    u = (grid[None, :] - v[j, None]) / h[j, None]
                    acc += (c[j, None] * np.exp(-0.5 * u * u)).sum(axis=0)
        for key, acc in sums.items():
            yield pd.DataFrame({group: [key] * points, "point": np.arange(points, dtype="int32"),
                                "_s": acc * _INV_SQRT_2PI})

    return (vc.mapInPandas(partial_sums, grid_schema)
            .groupBy(group, "point").agg(F.sum("_s").alias("_s")))


def kernel_density(df: DataFrame, value: str, group: str, points: int = 512,
                   quartiles: DataFrame | None = None) -> DataFrame:
    """Gaussian kernel density per group, summed exactly at ``points`` grid points.

    The grid spans the minimum to the maximum over all groups with two or more
    rows. Values are reduced to ``(group, value, count)`` first; each task
    then sums its values' kernel terms at every grid point (terms far from a
    value underflow to exactly 0.0, so nothing is cut off), and Spark adds the
    per-task sums per ``(group, point)``. ``quartiles`` is passed on to
    :func:`silverman_bandwidths`.
    """
    spark = df.sparkSession
    bw = bounded_broadcast(silverman_bandwidths(df, value, group, quartiles), materialize=True)
    vc = (df.where(~is_missing(value)).groupBy(group, value)
          .agg(F.count(F.lit(1)).alias("c")).join(bw, group))
    span = vc.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    schema = "group double, point int, x double, density double, bandwidth double"
    if span["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(span["lo"]), float(span["hi"])
    step = (hi - lo) / (points - 1)
    sums = _kernel_sums(vc.select(group, value, "c", "bandwidth"), value, group,
                        lo, step, points)
    per_group = bw.select(group, "n", "bandwidth",
                          F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = per_group.join(sums, [group, "point"], "left")
    return out.select(F.col(group).cast("double").alias("group"), "point",
                      (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                      (F.coalesce("_s", F.lit(0.0)) / (F.col("n") * F.col("bandwidth")))
                      .alias("density"),
                      "bandwidth")

