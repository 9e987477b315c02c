"""Jobs whose result no SQL states, checked against brute-force versions."""

import math
import os

import numpy as np
import pytest

from compare import duck
from padron.plans import census, income, survey


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.fixture(scope="module")
def sample(con):
    rows = con.sql(income.INCOME_STUDY_SQL).fetchall()
    return np.array(rows, dtype=float).reshape(-1, 5)


def _design(sample):
    y = sample[:, 0]
    X = np.column_stack([np.ones(len(y)), sample[:, 1], sample[:, 2],
                         (sample[:, 3] == 2.0).astype(float), sample[:, 4]])
    return X, y


def test_zone_household_count_approx_within_error(spark, data_dir, con):
    exact = dict(con.sql(f"""
        SELECT zonaloc_ref_id, count(DISTINCT hogar_ref_id) {census._JOINED_PERSONS}
        GROUP BY 1""").fetchall())
    got = {r.zonaloc_ref_id: r.n_hogares_approx
           for r in census.run_zone_household_count_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for z, n in exact.items():
        assert abs(got[z] - n) <= 0.08 * n


def test_survey_distinct_persons_approx_within_error(spark, data_dir, con):
    exact = dict(con.sql(f"""SELECT {survey.COMMUNE_CODE_SQL} AS c,
        count(DISTINCT (folio, id_persona)) FROM encuesta GROUP BY 1""").fetchall())
    got = {r.Comuna: r.n_personas_approx
           for r in survey.run_survey_distinct_persons_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.08 * n


def test_income_quantiles_approx_rank_error(spark, data_dir, con):
    vals = np.sort(np.array([r[0] for r in con.sql(
        "SELECT ytot FROM encuesta WHERE ytot > 0 AND NOT isnan(ytot)").fetchall()]))
    n = len(vals)
    rows = income.run_income_quantiles_approx(spark, data_dir).collect()
    assert sorted(r.p for r in rows) == pytest.approx([0.1 * i for i in range(1, 10)])
    for r in rows:
        assert r.n == n
        target = math.ceil(r.p * n)
        ranks = np.nonzero(vals == r.value)[0] + 1
        assert ranks.size and min(abs(ranks - target)) <= 0.01 * n


def test_ols_jobs_against_numpy(spark, data_dir, sample):
    X, y = _design(sample)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, p = X.shape
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    coef = {r.term: r for r in income.run_income_ols_coefficients(spark, data_dir).collect()}
    terms = ["(Intercept)", "educ", "edad", "sexo2", "tot_hog"]
    assert [coef[t].estimate for t in terms] == pytest.approx(list(beta), rel=1e-7)
    assert [coef[t].std_error for t in terms] == pytest.approx(list(se), rel=1e-6)
    for t in terms:
        assert 0.0 <= coef[t].p_value <= 1.0
    stats = income.run_income_ols_fit_statistics(spark, data_dir).first()
    tss = ((y - y.mean()) ** 2).sum()
    assert (stats.n, stats.df_model, stats.df_residual) == (n, 4, n - 5)
    assert stats.r2 == pytest.approx(1 - resid @ resid / tss, rel=1e-8)
    assert stats.sigma == pytest.approx(math.sqrt(s2), rel=1e-8)
    fitted = income.run_income_ols_fitted_values(spark, data_dir).collect()
    assert len(fitted) == n
    assert sum(r.residual for r in fitted) == pytest.approx(0.0, abs=1e-5 * np.abs(y).sum())
    summary = income.run_income_ols_residual_summary(spark, data_dir).first()
    q = np.quantile(resid, [0, 0.25, 0.5, 0.75, 1.0])
    got = [summary.min, summary.q1, summary.median, summary.q3, summary.max]
    assert got == pytest.approx(list(q), rel=1e-6, abs=1e-4)


def test_density_job_against_numpy(spark, data_dir, sample):
    rows = income.run_income_density_by_sex(spark, data_dir).collect()
    groups = {g: sample[sample[:, 3] == g, 0] for g in np.unique(sample[:, 3])}
    groups = {g: v for g, v in groups.items() if len(v) >= 2}
    lo = min(v.min() for v in groups.values())
    hi = max(v.max() for v in groups.values())
    grid = np.linspace(lo, hi, 512)
    assert len(rows) == 512 * len(groups)
    for r in rows[::37]:
        x = groups[r.group]
        sd = x.std(ddof=1)
        iqr = np.subtract(*np.quantile(x, [0.75, 0.25]))
        h = 0.9 * min(sd, iqr / 1.34) * len(x) ** -0.2
        expected = np.exp(-0.5 * ((grid[r.point] - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(expected, rel=1e-8, abs=1e-300)


def test_model_scoring_uses_the_fitted_coefficients(spark, data_dir, con, sample):
    X, y = _design(sample)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    latest = con.sql(survey.SURVEY_LATEST_RECORDS_SQL + "").fetchall()
    cols = [d[0] for d in con.sql(survey.SURVEY_LATEST_RECORDS_SQL).description]
    idx = {c: i for i, c in enumerate(cols)}
    expected = {}
    for r in latest:
        vals = [r[idx[c]] for c in ("educ", "edad", "sexo", "tot_hog")]
        if any(v is None or math.isnan(v) for v in vals) or vals[2] not in (1.0, 2.0):
            continue
        x = np.array([1.0, vals[0], vals[1], float(vals[2] == 2.0), vals[3]])
        expected[(r[idx["folio"]], r[idx["id_persona"]])] = x @ beta
    got = {(r.folio, r.id_persona): r.predicted
           for r in income.run_income_model_scoring(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-7, abs=1e-6)


def test_ols_by_commune_against_numpy(spark, data_dir, con):
    rows = con.sql(f"""WITH {income._ELIGIBLE_SQL.strip()},
        coded AS (SELECT *, {survey.COMMUNE_CODE_SQL} AS comuna FROM elig),
        cuts AS (SELECT comuna, quantile_cont(ingreso, 0.8) AS cut FROM coded
                 WHERE comuna IS NOT NULL GROUP BY comuna)
        SELECT c.comuna, ingreso, educ, edad, sexo, tot_hog FROM coded c JOIN cuts USING (comuna)
        WHERE ingreso < cut""").fetchall()
    got = {}
    for r in income.run_income_ols_by_commune(spark, data_dir).collect():
        got.setdefault(r.Comuna, {})[r.term] = r
    data = {}
    for r in rows:
        data.setdefault(r[0], []).append(r[1:])
    assert set(got) == set(data)
    checked = 0
    for comuna, vals in data.items():
        s = np.array(vals, dtype=float)
        X, y = _design(s)
        if len(y) < 10 or np.linalg.matrix_rank(X) < 5:
            continue
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        terms = ["(Intercept)", "educ", "edad", "sexo2", "tot_hog"]
        assert [got[comuna][t].estimate for t in terms] == pytest.approx(list(beta), rel=1e-6, abs=1e-6)
        assert all(got[comuna][t].n == len(y) for t in terms)
        checked += 1
    assert checked > 0
