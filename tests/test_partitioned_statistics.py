"""Statistics whose partial results come from several partitions."""

import math

from pyspark.sql import functions as F

from padron.operators import quantiles
from padron.operators.correlate import correlation_matrix, target_correlations
from padron.operators.describe import silverman_bandwidths
from padron.operators.factors import factor_code, factor_levels
from padron.operators.regression import Term, fit_ols_by_group


def _constant_groups(spark):
    """Sixty groups whose column ``x`` is constant at a value that doubles round."""
    return (spark.range(0, 6000, numPartitions=8)
            .selectExpr("id % 60 AS g", "(id % 60) / 7.0D + 0.1D AS x", "CAST(id % 97 AS DOUBLE) AS y")
            .repartition(8))


def test_constant_columns_have_no_correlation(spark):
    df = _constant_groups(spark)
    assert all(r.r is None for r in target_correlations(df, "y", ["x"], ["g"]).collect())
    matrix = correlation_matrix(df, ["x", "y"], ["g"]).collect()
    assert all(r.r == 1 if r.var_x == r.var_y else r.r is None for r in matrix)


def test_constant_terms_are_aliased_per_group(spark):
    df = _constant_groups(spark)
    rows = fit_ols_by_group(df, F.col("y"), [Term("x", F.col("x"))], ["g"]).collect()
    assert len(rows) == 120
    assert all((r.estimate is None) == (r.term == "x") for r in rows)


def test_constant_groups_take_their_value_as_bandwidth(spark):
    rows = silverman_bandwidths(_constant_groups(spark), "x", "g").collect()
    for r in rows:
        assert math.isclose(r.bandwidth, 0.9 * (r.g / 7.0 + 0.1) * r.n ** -0.2, rel_tol=1e-9)


def test_both_quantile_paths_keep_null_groups(spark, monkeypatch):
    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 > 0 THEN id % 3 END AS g", "CAST(id * 37 % 1009 AS DOUBLE) AS x")

    def result():
        rows = quantiles.grouped_quantiles(df, "x", [0.25, 0.5, 0.8], ["g"]).collect()
        return sorted((r.g or 0, r.p, r.value, r.n) for r in rows)

    small = result()
    monkeypatch.setattr(quantiles, "WINDOW_VALUES", 100)
    assert len(small) == 9 and result() == small


def test_factors_may_have_very_many_levels(spark):
    df = spark.range(12_000).select(F.col("id").cast("double").alias("x"))
    levels = factor_levels(df, "x")
    assert len(levels) == 12_000
    codes = df.where("x % 4000 = 0").select("x", factor_code("x", levels).alias("code")).collect()
    assert {(r.x, r.code) for r in codes} == {(0.0, 1), (4000.0, 4001), (8000.0, 8001)}
