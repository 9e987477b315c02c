"""How far the income model and the communes' income estimates can be trusted."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.codes import commune_code
from padron.operators.joins import bounded_broadcast
from padron.operators.regression import column_triangles, solve_triangle, triangle
from padron.plans import hierarchy
from padron.plans.income import IncomeStudy, build_study
from padron.plans.survey_estimates import commune_income_sampling_error
from padron.sources.tables import census_tables, survey_table

#: Years of schooling above which it counts as higher education.
SECONDARY = 12


def model_validation(study: IncomeStudy) -> DataFrame:
    """Leave each commune out of the income model in turn and predict its incomes.

    One pass reduces every commune to a small triangle that holds all that a fit needs. The fit
    outside a commune comes from the other triangles, and its errors inside from the commune's own, so
    rows are read once for all fits. ``study`` must keep ``estrato``. ``rmse_mean`` is the error of predicting
    the mean of the others.
    """
    columns = [F.lit(1.0), *(t.expr for t in study.model_terms()), F.col("ingreso")]
    found = column_triangles(study.sample, columns, commune_code("estrato")).collect()  # one row per commune
    r = {c.group: np.array(c.r).reshape(len(columns), -1) for c in found}
    n = {c.group: c.n for c in found}
    # Triangles before and after each commune, so leaving one out takes one merge.
    order, empty = list(r), np.zeros((len(columns),) * 2)
    before, after = [empty], [empty]
    for c in order:
        before.append(triangle(np.vstack([before[-1], r[c]])))
    for c in reversed(order):
        after.append(triangle(np.vstack([after[-1], r[c]])))
    rows = []
    for i, commune in enumerate(order):
        if commune is None:
            continue
        others = sum(n.values()) - n[commune]
        row = [int(commune), n[commune], others, None, None, None]
        if others:
            outside, inside = triangle(np.vstack([before[i], after[len(order) - 1 - i]])), r[commune]
            fit, _ = solve_triangle(others, outside)
            error = inside @ np.array([*(-(b or 0.0) for b in fit.estimates), 1.0])
            mean = outside[:, 0] @ outside[:, -1] / others
            flat = inside[:, -1] - mean * inside[:, 0]
            row[3:] = [float(inside[:, 0] @ error) / n[commune], *(float(np.sqrt(e @ e / n[commune])) for e in (error, flat))]
        rows.append(tuple(row))
    return study.sample.sparkSession.createDataFrame(
        rows, "Comuna int, n long, n_fit long, bias double, rmse double, rmse_mean double")


def shrunken_estimates(x: np.ndarray, y: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights of direct estimates ``y`` with errors ``s``, and the line through them at ``x``.

    Areas differ from the line by a variance that makes the weighted squares add up to their
    expectation (Fay and Herriot). Areas without an error above 0 follow the line. None if no line is determined.
    """
    fit = s > 0
    m = int(fit.sum())
    if m < 3 or np.ptp(x[fit]) == 0:
        return None

    def line(v: float) -> tuple[float, np.ndarray]:
        w = 1 / (v + s[fit] ** 2)
        mx, my = np.average(x[fit], weights=w), np.average(y[fit], weights=w)
        slope = (w * (x[fit] - mx) * (y[fit] - my)).sum() / (w * (x[fit] - mx) ** 2).sum()
        at = my + slope * (x - mx)
        return float((w * (y[fit] - at[fit]) ** 2).sum()), at

    low, high = 0.0, 1.0
    if line(0.0)[0] > m - 2:
        while line(high)[0] > m - 2:
            high *= 4
        for _ in range(200):  # the squares fall as the variance grows
            middle = (low + high) / 2
            low, high = (middle, high) if line(middle)[0] > m - 2 else (low, middle)
        low = (low + high) / 2
    return np.where(fit, low / (low + np.where(fit, s, 1) ** 2), 0.0), line(low)[1]


def small_area_income(encuesta: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per-capita income of every census commune: its own estimate drawn towards a line over schooling.

    The less certain a commune's survey estimate, the more it follows the line; communes without one follow it
    wholly. Only one row per commune reaches the driver.
    """
    known = {"known": F.col("escolaridad").isNotNull(), "higher": F.col("escolaridad") > SECONDARY}
    zones = hierarchy.zone_counts(tables, known).join(
        bounded_broadcast(hierarchy.zone_dimension(tables, ["zonaloc_ref_id", "codigo_comuna"])), "zonaloc_ref_id")
    shares = zones.groupBy("codigo_comuna").agg((F.sum("higher") / F.nullif(F.sum("known"), F.lit(0))).alias("share")).where(
        "share IS NOT NULL")
    direct = commune_income_sampling_error(encuesta).select(F.col("Comuna").alias("codigo_comuna"), "ypc_mean", "std_error")
    rows = shares.join(direct, "codigo_comuna", "left").collect()
    x, y, s = (np.array([np.nan if r[c] is None else r[c] for r in rows], float) for c in ("share", "ypc_mean", "std_error"))
    found = shrunken_estimates(x, np.nan_to_num(y), np.nan_to_num(s))
    out = []
    for i, r in enumerate(rows):
        weight = estimate = None
        if found:
            weight, line = float(found[0][i]), float(found[1][i])
            estimate = weight * r.ypc_mean + (1 - weight) * line if weight else line
        out.append((r.codigo_comuna, r.share, r.ypc_mean, r.std_error, weight, estimate))
    return encuesta.sparkSession.createDataFrame(
        out, "codigo_comuna int, share_superior double, direct double, std_error double, weight double, estimate double")


def run_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_validation(build_study(survey_table(spark, data_dir), keep=("estrato",)))


def run_small_area_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_area_income(survey_table(spark, data_dir), census_tables(spark, data_dir))
