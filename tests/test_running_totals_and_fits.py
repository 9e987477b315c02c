"""Running totals, factor codes, inequality and the two fits against direct calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.operators import running
from padron.operators.factors import level_codes, with_factor_code
from padron.operators.regression import Term, coefficient_table, fit_ols, fit_ols_by_qr
from padron.plans import income, survey
from padron.plans.income import IncomeStudy
from padron.plans.survey_estimates import income_inequality
from padron.sources.schemas import SURVEY_SCHEMA


@pytest.mark.parametrize("rows", [1_000_000, 7])
def test_running_totals_equal_sorted_sums(spark, rows):
    data = [(g, float(x * 37 % 101), x, 1) for g in (None, 1, 2) for x in range(60 if g else 3)]
    df = spark.createDataFrame(data, "g int, x double, v long, one int").repartition(4)
    found = running.running_totals(df, "x", {"total": "v", "rank": "one"}, ["g"], rows).collect()
    assert {(r.g, r.x, r.v, r.total, r["rank"]) for r in found} == {
        (g, x, v, sum(b for h, a, b, _ in data if h == g and a <= x), sum(h == g and a <= x for h, a, _, _ in data))
        for g, x, v, _ in data}
    assert running.running_totals(df.limit(0), "x", {"total": "v"}).count() == 0


def test_a_million_levels_are_numbered_without_gathering_them(spark, monkeypatch):
    monkeypatch.setattr(running, "RANGE_ROWS", 200_000)
    df = spark.range(1_000_000).select((F.col("id") * 2.0).alias("x"))
    codes = level_codes(df, "x")
    asked = spark.createDataFrame([(0.0,), (999_998.0,), (1_999_998.0,), (1.0,), (None,), (float("nan"),)], "x double")
    found = {str(r.x): r.code for r in with_factor_code(asked, "x", codes).collect()}
    assert found == {"0.0": 1, "999998.0": 500_000, "1999998.0": 1_000_000, "1.0": None, "None": None, "nan": None}


def _survey(spark, rows):
    """Survey rows from ``(folio, estrato, expr, ypc)``, made up; other columns are null."""
    names = ["folio", "estrato", "expr", "ypc"]
    full = [{"id_persona": 1, "version": 1, **dict(zip(names, r))} for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in SURVEY_SCHEMA.fields) for r in full], SURVEY_SCHEMA)


@pytest.mark.parametrize("rows", [1_000_000, 5])
def test_gini_equals_the_sum_over_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(running, "RANGE_ROWS", rows)
    rng = np.random.default_rng(2)
    people = [(i, 13101100.0 + 1000 * (i % 3), float(rng.integers(1, 9)), float(rng.integers(0, 20))) for i in range(90)]
    people += [(100, None, 2.0, 50.0), (101, 13109100.0, 3.0, 0.0), (102, 13101100.0, 1.0, -1.0), (103, 13101100.0, 0.0, 5.0)]
    found = {r.Comuna: r for r in income_inequality(_survey(spark, people)).collect()}
    good = [(None if e is None else int(e // 1000), w, y) for _, e, w, y in people if w > 0 and y >= 0]
    assert set(found) == {c for c, _, _ in good}
    for commune, r in found.items():
        w, y = np.array([(w, y) for c, w, y in good if commune is None or c == commune]).T
        assert (r.n, r.poblacion) == (len(w), w.sum()) and r.ypc_mean == pytest.approx((w * y).sum() / w.sum())
        reached = [(w[y <= x].sum() / w.sum(), x) for x in sorted(set(y))]
        assert [r.p10, r.p50, r.p90] == [min(x for s, x in reached if s >= p - 1e-12) for p in (0.1, 0.5, 0.9)]
        pairs = (w[:, None] * w * np.abs(y[:, None] - y)).sum()
        assert r.gini is None if not y.any() else r.gini == pytest.approx(pairs / (2 * w.sum() * (w * y).sum()))


def test_both_fits_agree_and_alias_alike(spark):
    rng = np.random.default_rng(4)
    rows = [(float(a), float(b), float(1e6 + 5 * a - b + e)) for a, b, e in zip(
        rng.normal(1e4, 1, 500), rng.integers(0, 9, 500), rng.normal(size=500))]
    df = spark.createDataFrame(rows, "a double, b double, y double").repartition(5)
    terms = [Term("a", F.col("a")), Term("same", F.lit(3.0) - 2 * F.col("a")), Term("b", F.col("b")), Term("none", F.lit(0.0))]
    by_qr, by_moments = ([tuple(r) for r in coefficient_table(spark, fit(df, F.col("y"), terms)).collect()]
                         for fit in (fit_ols_by_qr, fit_ols))
    for one, other in zip(by_qr, by_moments):
        assert one[0] == other[0] and one[1:] == (pytest.approx(other[1:], rel=1e-6) if other[1] is not None else (None,) * 4)
    assert [r[0] for r in by_qr if r[1] is None] == ["same", "none"]
    x = np.column_stack([np.ones(500), [r[0] for r in rows], [r[1] for r in rows]])
    assert [r[1] for r in by_qr if r[1] is not None] == pytest.approx(
        np.linalg.lstsq(x, np.array([r[2] for r in rows]), rcond=None)[0], rel=1e-7)
    assert all(r.estimate is None for r in coefficient_table(spark, fit_ols_by_qr(df.limit(0), F.col("y"), terms)).collect())


def test_the_second_sex_level_keeps_its_row(spark):
    sample = spark.createDataFrame([(float(i * i), float(i), float(i % 5), 2.0, 1.0 + i % 3) for i in range(30)],
                                   "ingreso double, educ double, edad double, sexo double, tot_hog double")
    study = IncomeStudy(sample, None, 30, spark.createDataFrame([(1.0,), (2.0,), (None,)], "sexo double"))
    rows = {r.term: tuple(r)[1:] for r in coefficient_table(spark, income.fit_model(study)).collect()}
    assert list(rows) == ["(Intercept)", "educ", "edad", "sexo2", "tot_hog"]
    assert rows["sexo2"] == (None,) * 4 and all(v is not None for v in rows["tot_hog"])


def test_reports_of_an_empty_survey_keep_their_rows(spark, tmp_path):
    _survey(spark, []).write.parquet(str(tmp_path / "encuesta.parquet"))
    summary = income.run_income_numeric_summary(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in summary) == [(c, *[None] * 6, 0) for c in ("edad", "educ", "ingreso", "tot_hog")]
    deciles = income.run_income_quantiles_approx(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in deciles] == [(round(0.1 * i, 1), None, 0) for i in range(1, 10)]
    audit = survey.run_prepare_survey_cast_audit(spark, str(tmp_path)).collect()
    assert len(audit) == 5 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in audit)
