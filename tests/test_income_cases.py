"""Hand-sized statistics cases built in the test, checked by hand or with NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.functions.codes import commune_code, to_integer
from padron.operators import correlate, describe
from padron.operators.factors import factor_code, factor_levels
from padron.operators.regression import Term, coefficient_table, fit_ols, fit_ols_by_group, fit_statistics
from padron.plans.income import build_study
from padron.plans.survey import latest_records, prepare_survey
from padron.sources import schemas


def test_integer_casts_truncate_and_null_out_of_range(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (3e9,), (float("nan"),), (None,), (float("inf"),)],
                               "x double")
    assert [r.v for r in df.select(to_integer("x").alias("v")).collect()] == [2, -2, None, None, None, None]


def test_commune_code_from_stratum(spark):
    df = spark.createDataFrame([(13101121.0,), (None,), (float("nan"),), (13605139.9,)], "e double")
    assert [r.c for r in df.select(commune_code("e").alias("c")).collect()] == [13101, None, None, 13605]


def test_factor_codes_follow_sorted_levels(spark):
    df = spark.createDataFrame([(10.0,), (2.0,), (10.0,), (None,), (float("nan"),)], "x double")
    levels = factor_levels(df, "x")
    assert levels == [2.0, 10.0]
    assert [r.c for r in df.select(factor_code("x", levels).alias("c")).collect()] == [2, 1, 2, None, None]


def test_round_half_even_label(spark):
    assert spark.range(1).select(F.bround(F.lit(0.125), 2).alias("v")).first().v == 0.12


def test_histogram_centres_first_bin_on_minimum(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 8)], "x double")
    rows = sorted(describe.histogram(df, "x", 5).collect())
    assert [r.n for r in rows] == [2, 2, 0, 0, 1]
    assert rows[0].lower == pytest.approx(-1.0) and rows[0].upper == pytest.approx(1.0)
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [tuple(r) for r in describe.histogram(const, "x", 5).collect()] == [(0, 3.95, 4.05, 2)]


def test_boxplot_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)]
                               + [("b", float(v)) for v in (1, 2, 3, 100)], "g string, x double")
    stats = {r.group: r for r in describe.boxplot_stats(df, "x", "g").collect()}
    a, b = stats["a"], stats["b"]
    assert (a.q1, a.median, a.q3, a.whisker_low, a.whisker_high, a.n_outliers) == (2, 3, 4, 1, 4, 1)
    assert (b.q1, b.median, b.q3) == (1.75, 2.5, 27.25)
    assert (b.whisker_low, b.whisker_high, b.n_outliers) == (1, 27.25, 1)
    out = describe.boxplot_outliers(df, "x", "g").collect()
    assert sorted((r.g, r.x) for r in out) == [("a", 100.0), ("b", 100.0)]


def test_density_matches_direct_sum(spark):
    df = spark.createDataFrame([(1.0, float(v)) for v in (1, 2, 3, 4, 5)], "g double, x double")
    rows = sorted(describe.kernel_density(df, "x", "g", points=3).collect(), key=lambda r: r.point)
    assert rows[0].bandwidth == pytest.approx(0.973585, abs=1e-6)
    assert [r.density for r in rows] == pytest.approx([0.140976, 0.198543, 0.140976], abs=1e-6)


def test_density_against_numpy_with_ties(spark):
    rng = np.random.default_rng(2)
    vals = {1.0: rng.normal(10, 3, 300).round(1), 2.0: rng.normal(14, 1, 200).round(0)}
    rows = [(g, float(v)) for g, vs in vals.items() for v in vs] + [(3.0, 5.0)]
    df = spark.createDataFrame(rows, "g double, x double")
    out = describe.kernel_density(df, "x", "g", points=64).collect()
    assert {r.group for r in out} == {1.0, 2.0}
    lo = min(v.min() for v in vals.values())
    hi = max(v.max() for v in vals.values())
    grid = np.linspace(lo, hi, 64)
    for r in out:
        x = vals[r.group]
        sd = x.std(ddof=1)
        iqr = np.subtract(*np.percentile(x, [75, 25]))
        h = 0.9 * min(sd, iqr / 1.34) * len(x) ** -0.2
        expected = np.exp(-0.5 * ((grid[r.point] - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert r.bandwidth == pytest.approx(h, rel=1e-12)
        assert r.x == pytest.approx(grid[r.point], rel=1e-12)
        assert r.density == pytest.approx(expected, rel=1e-9, abs=1e-15)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.var_x, r.var_y): r.r for r in correlate.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("b", "a")] is None
    assert rows[("a", "a")] == 1.0


def test_correlation_matrix_against_numpy(spark):
    rng = np.random.default_rng(4)
    m = rng.normal(size=(200, 3))
    m[:, 1] += m[:, 0]
    df = spark.createDataFrame([tuple(map(float, r)) for r in m], "a double, b double, c double")
    rows = {(r.var_x, r.var_y): r.r for r in correlate.correlation_matrix(df, ["a", "b", "c"]).collect()}
    expected = np.corrcoef(m, rowvar=False)
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            assert rows[(x, y)] == pytest.approx(expected[i, j], abs=1e-12)


def _small_fit(spark, extra=False):
    rows = [(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])]
    df = spark.createDataFrame(rows, "x double, y double")
    terms = [Term("x", F.col("x"))] + ([Term("x2", 2 * F.col("x"))] if extra else [])
    return df, fit_ols(df, F.col("y"), terms)


def test_ols_hand_case(spark):
    df, fit = _small_fit(spark)
    coef = {r.term: r for r in coefficient_table(spark, fit).collect()}
    assert coef["(Intercept)"].estimate == pytest.approx(2.2)
    assert coef["(Intercept)"].std_error == pytest.approx(0.938083, abs=1e-6)
    assert coef["(Intercept)"].p_value == pytest.approx(0.100743, abs=1e-6)
    assert coef["x"].estimate == pytest.approx(0.6)
    assert coef["x"].std_error == pytest.approx(0.282843, abs=1e-6)
    assert coef["x"].p_value == pytest.approx(0.124027, abs=1e-6)
    stats = fit_statistics(spark, fit).first()
    assert (stats.n, stats.df_model, stats.df_residual) == (5, 1, 3)
    assert stats.sigma == pytest.approx(0.894427, abs=1e-6)
    assert stats.r2 == pytest.approx(0.6) and stats.adj_r2 == pytest.approx(0.466667, abs=1e-6)
    assert stats.f_value == pytest.approx(4.5)
    assert stats.f_p_value == pytest.approx(coef["x"].p_value, abs=1e-9)
    resid = sorted(r.v for r in df.select((F.col("y") - fit.fitted()).alias("v")).collect())
    assert resid == pytest.approx([-0.8, -0.6, -0.2, 0.6, 1.0])


def test_ols_aliased_term_is_null(spark):
    _, fit = _small_fit(spark, extra=True)
    coef = {r.term: r for r in coefficient_table(spark, fit).collect()}
    assert coef["x2"].estimate is None and coef["x2"].std_error is None and coef["x2"].p_value is None
    assert coef["x"].estimate == pytest.approx(0.6)
    assert coef["x"].std_error == pytest.approx(0.282843, abs=1e-6)


def test_ols_against_numpy_and_grouped_fit(spark):
    rng = np.random.default_rng(9)
    n = 400
    x1, x2 = rng.normal(size=n), rng.integers(0, 2, n).astype(float)
    g = rng.integers(0, 3, n)
    y = 3 + 2 * x1 - 1.5 * x2 + rng.normal(size=n)
    df = spark.createDataFrame([(int(a), float(b), float(c), float(d)) for a, b, c, d in zip(g, x1, x2, y)],
                               "g int, x1 double, x2 double, y double")
    terms = [Term("x1", F.col("x1")), Term("x2", F.col("x2"))]
    fit = fit_ols(df, F.col("y"), terms)
    X = np.column_stack([np.ones(n), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert fit.solution.estimates == pytest.approx(list(beta), rel=1e-9)
    resid = y - X @ beta
    s2 = resid @ resid / (n - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    coef = {r.term: r for r in coefficient_table(spark, fit).collect()}
    assert [coef[t].std_error for t in ("(Intercept)", "x1", "x2")] == pytest.approx(list(se), rel=1e-8)
    grouped = fit_ols_by_group(df, F.col("y"), terms, ["g"]).collect()
    for grp in range(3):
        m = g == grp
        Xg = X[m]
        bg, *_ = np.linalg.lstsq(Xg, y[m], rcond=None)
        got = {r.term: r.estimate for r in grouped if r.g == grp}
        assert [got[t] for t in ("(Intercept)", "x1", "x2")] == pytest.approx(list(bg), rel=1e-9)


def _survey(spark, rows):
    """Survey rows made up for the test: (folio, id, version, ytot, edad, sexo)."""
    full = []
    for folio, pid, version, ytot, edad, sexo in rows:
        full.append((folio, pid, version, None, None, 13101100.0, 1.0, sexo, edad, 5.0, 8.0, 1.0,
                     ytot, ytot, 3.0, None))
    return spark.createDataFrame(full, schemas.SURVEY_SCHEMA)


def test_latest_records_keep_highest_version_once(spark):
    df = _survey(spark, [(1, 1, 1, 100.0, 30.0, 1.0), (1, 1, 2, 200.0, 31.0, 1.0),
                         (1, 1, 2, 200.0, 31.0, 1.0), (1, 2, 1, float("nan"), 40.0, 2.0)])
    rows = sorted(latest_records(df).collect())
    assert [(r.id_persona, r.version, r.ytot) for r in rows][0] == (1, 2, 200.0)
    assert len(rows) == 2 and math.isnan(rows[1].ytot)


def test_prepare_survey_keeps_every_row(spark):
    df = _survey(spark, [(1, 1, 1, 100.7, 30.9, 1.0), (1, 1, 1, 100.7, 30.9, 1.0),
                         (2, 1, 1, None, float("nan"), None)])
    rows = prepare_survey(df).collect()
    assert len(rows) == 3
    assert (rows[0].edad, rows[0].ypc, rows[0].Comuna) == (30, 100, 13101)
    assert (rows[2].edad, rows[2].sexo, rows[2].ypc) == (None, None, None)


def test_study_trims_ties_at_cut(spark):
    rows = [(i, 1, 1, float(v), 30.0, 1.0 + i % 2) for i, v in enumerate([10, 20, 30, 40, 50])]
    rows += [(9, 1, 1, -5.0, 30.0, 1.0), (10, 1, 1, 60.0, 70.0, 2.0), (11, 1, 1, None, 30.0, 3.0)]
    study = build_study(_survey(spark, rows))
    assert study.cut == pytest.approx(42.0) and study.n_eligible == 5
    assert sorted(r.ingreso for r in study.sample.collect()) == [10, 20, 30, 40]
    assert study.sex_levels == [1.0, 2.0, 3.0]
    const = build_study(_survey(spark, [(i, 1, 1, 7.0, 30.0, 1.0) for i in range(3)]))
    assert const.cut == 7.0 and const.sample.count() == 0
