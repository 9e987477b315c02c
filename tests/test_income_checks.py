"""Leave-one-out errors and shrunken estimates against direct calculations."""

import numpy as np
import pytest

from padron.plans import income_checks
from padron.plans.income import IncomeStudy
from padron.functions.codes import commune_code
from padron.plans.survey_estimates import commune_income_sampling_error
from padron.sources.tables import survey_table


def test_left_out_communes_equal_separate_fits(spark):
    rng = np.random.default_rng(5)
    rows = [(float(1000 * a + b + e), float(a), float(b), float(s), float(h), float(c) if c else None) for a, b, s, h, c, e in zip(
        rng.integers(0, 12, 400), rng.integers(18, 64, 400), rng.integers(1, 3, 400), rng.integers(1, 6, 400),
        rng.choice([0, 13101100, 13102200, 13103300], 400), rng.normal(0, 500, 400))]
    names = "ingreso double, educ double, edad double, sexo double, tot_hog double, estrato double"
    sample = spark.createDataFrame(rows, names).repartition(4)
    found = {r.Comuna: r for r in income_checks.model_validation(IncomeStudy(sample, None, 400, sample)).collect()}
    assert set(found) == {13101, 13102, 13103}
    y = np.array([r[0] for r in rows])
    x = np.array([[1, r[1], r[2], r[3] == 2, r[4]] for r in rows], float)
    of = np.array([int((r[5] or 0) // 1000) for r in rows])
    for commune, r in found.items():
        inside = of == commune
        error = y[inside] - x[inside] @ np.linalg.lstsq(x[~inside], y[~inside], rcond=None)[0]
        assert (r.n, r.n_fit) == (inside.sum(), (~inside).sum())
        assert (r.bias, r.rmse, r.rmse_mean) == pytest.approx(
            (error.mean(), np.sqrt((error ** 2).mean()), np.sqrt(((y[inside] - y[~inside].mean()) ** 2).mean())), rel=1e-8)
    alone = sample.where(commune_code("estrato") == 13101)
    only = income_checks.model_validation(IncomeStudy(alone, None, 1, sample)).collect()
    assert [(r.n_fit, r.bias, r.rmse, r.rmse_mean) for r in only] == [(0, None, None, None)]
    assert income_checks.model_validation(IncomeStudy(sample.limit(0), None, 0, sample)).count() == 0


def test_shrinkage_balances_the_squares():
    rng = np.random.default_rng(1)
    x, s = rng.random(30), rng.uniform(1, 3, 30)
    y = 10 + 5 * x + rng.normal(0, 6, 30)
    s[3] = 0
    weight, line = income_checks.shrunken_estimates(x, y, s)
    fit = s > 0
    v = (weight[fit] * s[fit] ** 2 / (1 - weight[fit]))
    assert v == pytest.approx(np.full(29, v[0])) and v[0] > 0 and weight[3] == 0
    a = np.column_stack([np.ones(29), x[fit]]) / np.sqrt(v[0] + s[fit] ** 2)[:, None]
    b, rest, *_ = np.linalg.lstsq(a, y[fit] / np.sqrt(v[0] + s[fit] ** 2), rcond=None)
    assert rest[0] == pytest.approx(27) and line == pytest.approx(b[0] + b[1] * x)
    exact = income_checks.shrunken_estimates(x, 1 + 2 * x, s)
    assert not exact[0].any() and exact[1] == pytest.approx(1 + 2 * x)
    assert income_checks.shrunken_estimates(x[:2], y[:2], s[:2]) is None
    assert income_checks.shrunken_estimates(x * 0, y, s) is None


def test_every_census_commune_has_an_estimate(spark, sf_small):
    rows = income_checks.run_small_area_income(spark, sf_small).collect()
    direct = {r.Comuna: r for r in commune_income_sampling_error(survey_table(spark, sf_small)).collect()}
    assert len(rows) > 40 and all(r.estimate is not None and 0 <= r.weight < 1 and 0 <= r.share_superior <= 1 for r in rows)
    assert {r.codigo_comuna: r.direct for r in rows if r.direct is not None} == pytest.approx(
        {c: r.ypc_mean for c, r in direct.items() if c in {r.codigo_comuna for r in rows}})
