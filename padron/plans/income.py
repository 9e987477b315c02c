"""The income study: analysis sample, distribution reports, correlations, model.

The sample takes every survey row (re-sends and revisions count) with income
``ingreso = ytot``, ``educ``, ``edad``, ``sexo`` and ``tot_hog`` all present
(neither null nor NaN), positive income and age under 65, then drops rows at
or above the 0.80 quantile of income over those rows. Sex is a factor whose
levels come from the unfiltered intake, in ascending order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.functions.codes import commune_code, is_missing
from padron.operators import correlate, describe
from padron.operators.factors import factor_code, factor_levels, level_codes, level_label, level_table
from padron.operators.quantiles import global_quantiles, quantile_columns
from padron.operators.regression import (
    OlsFit,
    Term,
    coefficient_table,
    fit_ols,
    fit_ols_by_group,
    fit_ols_by_qr,
    fit_statistics,
)
from padron.plans.survey import PERSON_KEY, latest_records
from padron.session import output_path
from padron.sources.tables import survey_table, write_table

STUDY_COLUMNS = ["ingreso", "educ", "edad", "sexo", "tot_hog"]
PREDICTORS = ["educ", "edad", "sexo", "tot_hog"]
TRIM_P = 0.8
MAX_AGE = 65
#: Relative difference up to which two fits of the model agree.
AGREEMENT = 1e-6
#: Reports of the study built and written at the same time.
REPORT_JOBS = 4


def study_columns(encuesta: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The five study columns (income renamed ``ingreso``), plus ``keep``."""
    return encuesta.select(F.col("ytot").alias("ingreso"), "educ", "edad", "sexo",
                           "tot_hog", *keep)


def complete(df: DataFrame) -> DataFrame:
    """Rows with every study column present."""
    cond = F.lit(True)
    for c in STUDY_COLUMNS:
        cond = cond & ~is_missing(c)
    return df.where(cond)


def eligible(df: DataFrame) -> DataFrame:
    """Complete rows with positive income and age under 65 (before the trim)."""
    return complete(df).where((F.col("ingreso") > 0) & (F.col("edad") < MAX_AGE))


@dataclass
class IncomeStudy:
    """The analysis sample and the facts the reports need about it."""

    sample: DataFrame
    cut: float | None
    n_eligible: int
    #: The unfiltered intake, which the levels of the sex factor come from.
    intake: DataFrame

    @cached_property
    def sex_levels(self) -> list:
        """Worked out when a report first asks for them."""
        return factor_levels(self.intake, "sexo")

    def sex_code(self):
        return factor_code("sexo", self.sex_levels)

    def used_sex_levels(self) -> list:
        present = {r["sexo"] for r in self.sample.select("sexo").distinct().collect()}
        return [lv for lv in self.sex_levels if lv in present]

    def model_terms(self) -> list[Term]:
        """educ, edad, one indicator per sex level of the survey after the first, tot_hog.

        An indicator that the sample leaves constant is aliased by the fit.
        """
        sex_terms = [Term(f"sexo{level_label(lv)}", (F.col("sexo") == F.lit(lv)).cast("double"))
                     for lv in self.sex_levels[1:]]
        return ([Term("educ", F.col("educ")), Term("edad", F.col("edad"))] + sex_terms
                + [Term("tot_hog", F.col("tot_hog"))])


def build_study(encuesta: DataFrame, keep: tuple[str, ...] = ()) -> IncomeStudy:
    """The analysis sample; the 0.80 cut is computed once and applied as a literal."""
    rows = eligible(study_columns(encuesta, keep))
    n, qs = global_quantiles(rows, "ingreso", [TRIM_P])
    cut = qs[TRIM_P]
    sample = rows.where(F.col("ingreso") < F.lit(cut)) if cut is not None else rows.where(F.lit(False))
    return IncomeStudy(sample, cut, n, encuesta)


def _study(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> IncomeStudy:
    return build_study(survey_table(spark, data_dir), keep)


def income_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis sample (five columns)."""
    return _study(spark, data_dir).sample.select(*STUDY_COLUMNS)


# --------------------------------------------------------------------- the cut

def trim_cut(study: IncomeStudy) -> DataFrame:
    """``(p, value, n, n_tied)``: the cut, the rows it was taken over and its ties."""
    spark = study.sample.sparkSession
    schema = "p double, value double, n long, n_tied long"
    return spark.createDataFrame([(TRIM_P, study.cut, study.n_eligible, None)], schema)


def run_income_trim_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    encuesta = survey_table(spark, data_dir)
    study = build_study(encuesta)
    rows = eligible(study_columns(encuesta))
    tied = 0 if study.cut is None else rows.where(F.col("ingreso") == F.lit(study.cut)).count()
    return trim_cut(study).withColumn("n_tied", F.lit(tied).cast("long"))


def run_income_sample_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each step of building the sample, with the cut and its ties."""
    encuesta = survey_table(spark, data_dir)
    base = study_columns(encuesta)
    study = build_study(encuesta)
    cut = study.cut
    cut_lit = F.lit(cut).cast("double")
    counts = base.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(_complete_cond()).alias("complete"),
        F.count_if(_complete_cond() & (F.col("ingreso") > 0)).alias("positive_income"),
        F.count_if(_complete_cond() & (F.col("ingreso") > 0) & (F.col("edad") < MAX_AGE))
        .alias("under_65"),
        F.count_if(_complete_cond() & (F.col("ingreso") > 0) & (F.col("edad") < MAX_AGE)
                   & (F.col("ingreso") < cut_lit)).alias("below_cut"),
        F.count_if(_complete_cond() & (F.col("ingreso") > 0) & (F.col("edad") < MAX_AGE)
                   & (F.col("ingreso") == cut_lit)).alias("ties"))
    steps = ["input", "complete", "positive_income", "under_65", "below_cut"]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("name"),
                              F.col(s).cast("long").alias("n_rows"),
                              (cut_lit if s == "below_cut" else F.lit(None).cast("double")).alias("cut"),
                              (F.col("ties").cast("long") if s == "below_cut"
                               else F.lit(None).cast("long")).alias("n_dropped_ties"))
                     for i, s in enumerate(steps)])
    return counts.select(F.explode(rows).alias("_s")).select("_s.*")


def _complete_cond():
    cond = F.lit(True)
    for c in STUDY_COLUMNS:
        cond = cond & ~is_missing(c)
    return cond


# ---------------------------------------------------------------- the factor

def run_sex_factor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sex code of the intake with its level number and row count."""
    return level_codes(survey_table(spark, data_dir), "sexo", "n_rows")


def run_sex_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows per sex level; levels unused by the sample show 0."""
    study = _study(spark, data_dir)
    return level_table(study.sample, "sexo", study.sex_levels, "n")


# ------------------------------------------------------------ distribution reports

def run_income_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.numeric_summary(_study(spark, data_dir).sample,
                                    ["ingreso", "educ", "edad", "tot_hog"])


def run_income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.histogram(_study(spark, data_dir).sample, "ingreso", 50)


def run_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.histogram(_study(spark, data_dir).sample, "edad", 40)


def run_income_boxplot_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.boxplot_stats(_study(spark, data_dir).sample, "ingreso", "educ")


def run_income_boxplot_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.boxplot_stats(_study(spark, data_dir).sample, "ingreso", "sexo")


def boxplot_outliers(sample: DataFrame, fences: dict[str, DataFrame] | None = None) -> DataFrame:
    """Sample rows outside their group's fences, by education and by sex."""
    parts = []
    for grouping in ("educ", "sexo"):
        rows = describe.boxplot_outliers(sample.select(*STUDY_COLUMNS), "ingreso", grouping,
                                         (fences or {}).get(grouping))
        parts.append(rows.select(F.lit(grouping).alias("grouping"),
                                 F.col(grouping).alias("group"), *STUDY_COLUMNS))
    return parts[0].unionByName(parts[1])


def run_income_boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplot_outliers(_study(spark, data_dir).sample)


def run_income_density_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.kernel_density(_study(spark, data_dir).sample, "ingreso", "sexo", 512)


# ------------------------------------------------------------------ correlations

def coded_sample(study: IncomeStudy, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sample with ``sexo`` replaced by its level code."""
    return study.sample.select("ingreso", "educ", "edad",
                               study.sex_code().cast("double").alias("sexo"), "tot_hog", *keep)


def run_income_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlate.correlation_matrix(coded_sample(_study(spark, data_dir)), STUDY_COLUMNS)


def target_correlations(study: IncomeStudy) -> DataFrame:
    """Predictors ranked by |r| with income, with the chart's rounded labels."""
    r = correlate.target_correlations(coded_sample(study), "ingreso", PREDICTORS).drop("n")
    ranked = correlate.rank_by_magnitude(r, "r", PREDICTORS)
    hjust = F.when(F.col("r") > 0, F.lit(-0.2)).when(F.col("r") <= 0, F.lit(1.2))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "variable", "r",
                         F.abs("r").alias("abs_r"), F.bround("r", 2).alias("label"),
                         hjust.alias("hjust"))


def run_income_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_correlations(_study(spark, data_dir))


def run_predictor_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis order of the ranked bar chart: ascending mean |r| per predictor."""
    tc = target_correlations(_study(spark, data_dir))
    mean_abs = tc.groupBy("variable").agg(F.avg("abs_r").alias("abs_r"))
    ordered = correlate.rank_by_magnitude(mean_abs, "abs_r", PREDICTORS, descending=False,
                                          rank_name="position")
    return ordered.select("variable", F.col("position").cast("int").alias("position"), "abs_r")


def run_income_correlation_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    study = _study(spark, data_dir, keep=("estrato",))
    coded = coded_sample(study, keep=("estrato",)).withColumn("Comuna", commune_code("estrato"))
    coded = coded.where(F.col("Comuna").isNotNull())
    return correlate.target_correlations(coded, "ingreso", PREDICTORS, by=["Comuna"]) \
        .select("Comuna", "variable", F.col("n").cast("long").alias("n"), "r")


def run_income_summary_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commune code (null for rows without one), the income summary of the sample."""
    study = _study(spark, data_dir, keep=("estrato",))
    rows = study.sample.withColumn("Comuna", commune_code("estrato"))
    basic = rows.groupBy("Comuna").agg(F.count(F.lit(1)).alias("n"), F.min("ingreso").alias("min"),
                                       F.avg("ingreso").alias("mean"), F.max("ingreso").alias("max"))
    q = quantile_columns(rows.withColumn("_k", F.coalesce(F.col("Comuna"), F.lit(-1)))
                         .withColumn("_isnull", F.col("Comuna").isNull()),
                         "ingreso", describe.QUARTILES, ["_k", "_isnull"]).drop("n")
    q = q.select(F.when(~F.col("_isnull"), F.col("_k")).alias("Comuna"), "q1", "median", "q3")
    return (basic.join(q, basic["Comuna"].eqNullSafe(q["Comuna"]))
            .select(basic["Comuna"], F.col("n").cast("long").alias("n"), "min", "q1", "median",
                    "mean", "q3", "max"))


def run_income_quantiles_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 0.80 cut of income per commune over the eligible rows."""
    rows = eligible(study_columns(survey_table(spark, data_dir), ("estrato",)))
    rows = rows.withColumn("Comuna", commune_code("estrato")).where(F.col("Comuna").isNotNull())
    named = {**describe.QUARTILES, "p80": TRIM_P}
    return quantile_columns(rows, "ingreso", named, ["Comuna"]).select(
        "Comuna", F.col("n").cast("long").alias("n"), "q1", "median", "q3", "p80")


def run_income_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every positive, non-missing income (rank error ≤ 1e-4 n)."""
    enc = survey_table(spark, data_dir)
    vals = enc.where(~is_missing("ytot") & (F.col("ytot") > 0))
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = vals.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("ytot", probs, 10_000).alias("q"))
    return agg.select(F.posexplode(F.array(*map(F.lit, probs))).alias("_at", "p"), "q", "n").select(
        "p", F.get("q", "_at").alias("value"), "n")


# ------------------------------------------------------------------------ model

def fit_model(study: IncomeStudy) -> OlsFit:
    return fit_ols(study.sample, F.col("ingreso"), study.model_terms())


def run_income_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample row: intercept, the model's terms and the response.

    All sex levels of the survey have their column, also those that the sample lacks.
    """
    study = _study(spark, data_dir)
    terms = study.model_terms()
    return study.sample.select(F.lit(1.0).alias("intercept"),
                               *[t.expr.cast("double").alias(t.name) for t in terms],
                               F.col("ingreso"))


def run_income_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return coefficient_table(spark, fit_model(_study(spark, data_dir)))


def run_income_ols_coefficients_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's coefficients by orthogonal factors instead of moments, to check the latter.

    Terms on which the two fits disagree go to the table ``income_ols_differences``.
    """
    study = _study(spark, data_dir)
    terms = study.model_terms()
    expected = coefficient_table(spark, fit_ols_by_qr(study.sample, F.col("ingreso"), terms))
    found = coefficient_table(spark, fit_ols(study.sample, F.col("ingreso"), terms))
    both = expected.join(found.select("term", *(F.col(c).alias(f"fitted_{c}") for c in found.columns[1:])), "term")
    agree = F.lit(True)
    for c in ("estimate", "std_error"):
        a, b = F.col(c), F.col(f"fitted_{c}")
        agree = agree & (a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= AGREEMENT * F.abs(a), F.lit(False)))
    write_table(both.where(~agree), output_path(spark, "income_ols_differences"))
    return expected.withColumn("p_value", F.round("p_value", 12))


def run_income_ols_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_statistics(spark, fit_model(_study(spark, data_dir)))


def fitted_values(study: IncomeStudy, fit: OlsFit) -> DataFrame:
    fitted = fit.fitted()
    return study.sample.select(*STUDY_COLUMNS, fitted.alias("fitted"),
                               (F.col("ingreso") - fitted).alias("residual"))


def run_income_ols_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    study = _study(spark, data_dir)
    return fitted_values(study, fit_model(study))


def run_income_ols_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    study = _study(spark, data_dir)
    resid = fitted_values(study, fit_model(study)).select("residual")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    _, q = global_quantiles(resid, "residual", probs)
    schema = "min double, q1 double, median double, q3 double, max double"
    return spark.createDataFrame([tuple(q[p] for p in probs)], schema)


def run_income_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted income for every current survey person with complete predictors."""
    encuesta = survey_table(spark, data_dir)
    study = build_study(encuesta)
    fit = fit_model(study)
    levels = study.used_sex_levels()
    # Only the key and the predictors enter the version pick, so the scan reads just those.
    current = latest_records(encuesta.select(*PERSON_KEY, "version", *PREDICTORS))
    cond = F.col("sexo").isin(levels) if levels else F.lit(False)
    for c in PREDICTORS:
        cond = cond & ~is_missing(c)
    scored = current.where(cond)
    pred = fit.fitted()
    return scored.select("folio", "id_persona", pred.alias("predicted"))


def run_income_ols_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income model fitted per commune code, each with its own 0.80 cut."""
    encuesta = survey_table(spark, data_dir)
    levels = factor_levels(encuesta, "sexo")
    rows = eligible(study_columns(encuesta, ("estrato",)))
    rows = rows.withColumn("Comuna", commune_code("estrato")).where(F.col("Comuna").isNotNull())
    cuts = quantile_columns(rows, "ingreso", {"_cut": TRIM_P}, ["Comuna"]).drop("n")
    from padron.operators.joins import bounded_broadcast

    sample = rows.join(bounded_broadcast(cuts, materialize=True), "Comuna") \
        .where(F.col("ingreso") < F.col("_cut"))
    present = {r["sexo"] for r in rows.select("sexo").distinct().collect()}
    used = [lv for lv in levels if lv in present]
    terms = ([Term("educ", F.col("educ")), Term("edad", F.col("edad"))]
             + [Term(f"sexo{level_label(lv)}", (F.col("sexo") == F.lit(lv)).cast("double"))
                for lv in used[1:]]
             + [Term("tot_hog", F.col("tot_hog"))])
    return fit_ols_by_group(sample, F.col("ingreso"), terms, ["Comuna"])


# ----------------------------------------------------------------- whole study

def write_reports(study: IncomeStudy, base: str, parallel_jobs: int = REPORT_JOBS) -> None:
    """Write every report of the study under ``base``, one folder per report.

    Reports are independent small jobs over the same stored sample, so up to
    ``parallel_jobs`` of them are built and written at once from separate
    threads; Spark runs their stages side by side instead of leaving most
    executors idle during each small job. The boxplot fences of each grouping
    are computed once, first, and shared by the statistics, the outlier
    listing and the density's bandwidths; the density, the longest report,
    starts right after them.
    """
    s = study.sample
    spark = s.sparkSession

    def model_reports() -> None:
        fit = fit_model(study)
        write_table(coefficient_table(spark, fit), f"{base}/model_coefficients")
        write_table(fit_statistics(spark, fit), f"{base}/model_fit")

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        # Submitted first, so the fences are running before any report waits on them.
        fence_jobs = {g: pool.submit(describe.materialized_fences, s, "ingreso", g)
                      for g in ("educ", "sexo")}

        def fences(group: str) -> DataFrame:
            return fence_jobs[group].result()

        builders = {
            "density_by_sex": lambda: describe.kernel_density(s, "ingreso", "sexo", 512,
                                                              quartiles=fences("sexo")),
            "summary": lambda: describe.numeric_summary(s, ["ingreso", "educ", "edad",
                                                            "tot_hog"]),
            "sex_level_counts": lambda: level_table(s, "sexo", study.sex_levels, "n"),
            "income_histogram": lambda: describe.histogram(s, "ingreso", 50),
            "age_histogram": lambda: describe.histogram(s, "edad", 40),
            "boxplot_by_education": lambda: describe.boxplot_stats(s, "ingreso", "educ",
                                                                   fences("educ")),
            "boxplot_by_sex": lambda: describe.boxplot_stats(s, "ingreso", "sexo",
                                                             fences("sexo")),
            "boxplot_outliers": lambda: boxplot_outliers(s, {g: fences(g) for g in fence_jobs}),
            "correlation_matrix": lambda: correlate.correlation_matrix(coded_sample(study),
                                                                       STUDY_COLUMNS),
            "target_correlations": lambda: target_correlations(study),
        }
        tasks = [lambda name=name, build=build: write_table(build(), f"{base}/{name}")
                 for name, build in builders.items()]
        tasks.insert(1, model_reports)
        for done in [pool.submit(task) for task in tasks] + list(fence_jobs.values()):
            done.result()


def run_income_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sample once, write it and every report under ``income_study/``.

    The sample is written first and every report reads that written copy, so
    the survey is scanned for the sample only once and the reports share it.
    Returns the written sample.
    """
    study = _study(spark, data_dir)
    base = output_path(spark, "income_study")
    stored = write_table(study.sample.select(*STUDY_COLUMNS), f"{base}/sample")
    stored = stored.persist(StorageLevel.MEMORY_AND_DISK)
    shared = IncomeStudy(stored, study.cut, study.n_eligible, study.intake)
    try:
        write_reports(shared, base)
    finally:
        stored.unpersist()
    return spark.read.schema(T.StructType(stored.schema.fields)).parquet(f"{base}/sample")


# ------------------------------------------------------ SQL statements of the results
# DuckDB statements over views named like the tables, stating what the income
# jobs return; the tests compare each job with its statement.

_ELIGIBLE_SQL = """
elig AS (
  SELECT ytot AS ingreso, educ, edad, sexo, tot_hog, estrato FROM encuesta
  WHERE ytot IS NOT NULL AND NOT isnan(ytot) AND educ IS NOT NULL AND NOT isnan(educ)
    AND edad IS NOT NULL AND NOT isnan(edad) AND sexo IS NOT NULL AND NOT isnan(sexo)
    AND tot_hog IS NOT NULL AND NOT isnan(tot_hog) AND ytot > 0 AND edad < 65),
cut AS (SELECT quantile_cont(ingreso, 0.8) AS cut, count(*) AS n FROM elig)"""

_SAMPLE_SQL = f"""WITH {_ELIGIBLE_SQL},
sample AS (SELECT elig.* FROM elig, cut WHERE ingreso < cut.cut),
levels AS (SELECT sexo AS level, CAST(row_number() OVER (ORDER BY sexo) AS INTEGER) AS code
           FROM (SELECT DISTINCT sexo FROM encuesta WHERE sexo IS NOT NULL AND NOT isnan(sexo)))"""

INCOME_STUDY_SQL = f"{_SAMPLE_SQL}\nSELECT ingreso, educ, edad, sexo, tot_hog FROM sample"

INCOME_TRIM_CUT_SQL = f"""WITH {_ELIGIBLE_SQL}
SELECT 0.8 AS p, cut.cut AS value, cut.n AS n,
       (SELECT count(*) FROM elig WHERE ingreso = cut.cut) AS n_tied FROM cut"""

INCOME_SAMPLE_FUNNEL_SQL = f"""WITH {_ELIGIBLE_SQL},
base AS (SELECT ytot AS ingreso, educ, edad, sexo, tot_hog FROM encuesta),
comp AS (SELECT * FROM base WHERE ingreso IS NOT NULL AND NOT isnan(ingreso)
         AND educ IS NOT NULL AND NOT isnan(educ) AND edad IS NOT NULL AND NOT isnan(edad)
         AND sexo IS NOT NULL AND NOT isnan(sexo) AND tot_hog IS NOT NULL AND NOT isnan(tot_hog))
SELECT 1 AS step, 'input' AS name, (SELECT count(*) FROM base) AS n_rows,
       CAST(NULL AS DOUBLE) AS cut, CAST(NULL AS BIGINT) AS n_dropped_ties
UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM comp), NULL, NULL
UNION ALL SELECT 3, 'positive_income', (SELECT count(*) FROM comp WHERE ingreso > 0), NULL, NULL
UNION ALL SELECT 4, 'under_65', (SELECT count(*) FROM elig), NULL, NULL
UNION ALL SELECT 5, 'below_cut', (SELECT count(*) FROM elig, cut WHERE ingreso < cut.cut),
  (SELECT cut FROM cut), (SELECT count(*) FROM elig, cut WHERE ingreso = cut.cut)"""

SEX_FACTOR_CODES_SQL = """
SELECT sexo AS level, CAST(row_number() OVER (ORDER BY sexo) AS INTEGER) AS code, count(*) AS n_rows
FROM encuesta WHERE sexo IS NOT NULL AND NOT isnan(sexo) GROUP BY sexo"""

SEX_LEVEL_COUNTS_SQL = f"""{_SAMPLE_SQL}
SELECT l.level, l.code, count(s.sexo) AS n
FROM levels l LEFT JOIN sample s ON s.sexo = l.level GROUP BY l.level, l.code"""

INCOME_NUMERIC_SUMMARY_SQL = f"""{_SAMPLE_SQL},
long AS (SELECT 'ingreso' AS variable, ingreso AS v FROM sample
         UNION ALL SELECT 'educ', educ FROM sample UNION ALL SELECT 'edad', edad FROM sample
         UNION ALL SELECT 'tot_hog', tot_hog FROM sample)
SELECT variable, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max, CAST(0 AS BIGINT) AS n_missing
FROM long GROUP BY variable"""


def _hist_sql(column: str, bins: int) -> str:
    from padron.plans.census import _histogram_sql

    body = _histogram_sql(f"SELECT {column} AS x FROM sample", bins)
    return f"{_SAMPLE_SQL},{body.strip()[len('WITH '):]}"


INCOME_HISTOGRAM_SQL = _hist_sql("ingreso", 50)
AGE_HISTOGRAM_SQL = _hist_sql("edad", 40)


def _boxplot_sql(group: str) -> str:
    return f"""{_SAMPLE_SQL},
q AS (SELECT {group} AS g, count(*) AS n, quantile_cont(ingreso, 0.25) AS q1,
             quantile_cont(ingreso, 0.5) AS median, quantile_cont(ingreso, 0.75) AS q3
      FROM sample GROUP BY {group}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS "group", f.n, least(min(s.ingreso) FILTER (WHERE s.ingreso BETWEEN f.lo AND f.hi), f.q1) AS whisker_low,
       f.q1, f.median, f.q3,
       greatest(max(s.ingreso) FILTER (WHERE s.ingreso BETWEEN f.lo AND f.hi), f.q3) AS whisker_high,
       count(*) FILTER (WHERE s.ingreso < f.lo OR s.ingreso > f.hi) AS n_outliers
FROM f JOIN sample s ON s.{group} = f.g
GROUP BY f.g, f.n, f.q1, f.median, f.q3"""


INCOME_BOXPLOT_BY_EDUCATION_SQL = _boxplot_sql("educ")
INCOME_BOXPLOT_BY_SEX_SQL = _boxplot_sql("sexo")

INCOME_BOXPLOT_OUTLIERS_SQL = f"""{_SAMPLE_SQL},
fe AS (SELECT educ AS g, quantile_cont(ingreso, 0.25) AS q1, quantile_cont(ingreso, 0.75) AS q3
       FROM sample GROUP BY educ),
fs AS (SELECT sexo AS g, quantile_cont(ingreso, 0.25) AS q1, quantile_cont(ingreso, 0.75) AS q3
       FROM sample GROUP BY sexo)
SELECT 'educ' AS grouping, s.educ AS "group", s.ingreso, s.educ, s.edad, s.sexo, s.tot_hog
FROM sample s JOIN fe ON s.educ = fe.g
WHERE s.ingreso < fe.q1 - 1.5 * (fe.q3 - fe.q1) OR s.ingreso > fe.q3 + 1.5 * (fe.q3 - fe.q1)
UNION ALL
SELECT 'sexo', s.sexo, s.ingreso, s.educ, s.edad, s.sexo, s.tot_hog
FROM sample s JOIN fs ON s.sexo = fs.g
WHERE s.ingreso < fs.q1 - 1.5 * (fs.q3 - fs.q1) OR s.ingreso > fs.q3 + 1.5 * (fs.q3 - fs.q1)"""

_CODED_SQL = f"""{_SAMPLE_SQL},
coded AS (SELECT s.ingreso, s.educ, s.edad, CAST(l.code AS DOUBLE) AS sexo, s.tot_hog, s.estrato
          FROM sample s JOIN levels l ON l.level = s.sexo)"""


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
    return (f"covar_samp({a}, {b}) / nullif(stddev_samp({a}) * stddev_samp({b}), 0)")


INCOME_CORRELATION_MATRIX_SQL = _CODED_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS var_x, '{b}' AS var_y, {_corr_sql(a, b)} AS r FROM coded"
    for a in STUDY_COLUMNS for b in STUDY_COLUMNS)

_TARGET_SQL = _CODED_SQL + """,
tc AS (""" + "\n UNION ALL ".join(
    f"SELECT '{v}' AS variable, {i} AS pos, {_corr_sql('ingreso', v)} AS r FROM coded"
    for i, v in enumerate(PREDICTORS)) + ")"

INCOME_TARGET_CORRELATIONS_SQL = _TARGET_SQL + """
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, pos) AS INTEGER) AS rank,
       variable, r, abs(r) AS abs_r, round_even(r, 2) AS label,
       CASE WHEN r > 0 THEN -0.2 WHEN r <= 0 THEN 1.2 END AS hjust
FROM tc"""

PREDICTOR_DISPLAY_ORDER_SQL = _TARGET_SQL + """
SELECT variable, CAST(row_number() OVER (ORDER BY abs(r) ASC NULLS LAST, pos) AS INTEGER) AS position,
       abs(r) AS abs_r
FROM tc"""

_COMMUNE_OF_SAMPLE = ("CASE WHEN estrato IS NOT NULL AND NOT isnan(estrato) THEN "
                      "TRY_CAST(substr(CAST(CAST(trunc(estrato) AS HUGEINT) AS VARCHAR), 1, 5) AS INTEGER) END")

INCOME_CORRELATION_BY_COMMUNE_SQL = _CODED_SQL + f""",
cc AS (SELECT *, {_COMMUNE_OF_SAMPLE} AS comuna FROM coded)
""" + "\nUNION ALL ".join(
    f"SELECT comuna AS \"Comuna\", '{v}' AS variable, count(*) AS n, {_corr_sql('ingreso', v)} AS r "
    f"FROM cc WHERE comuna IS NOT NULL GROUP BY comuna" for v in PREDICTORS)

INCOME_SUMMARY_BY_COMMUNE_SQL = f"""{_SAMPLE_SQL}
SELECT {_COMMUNE_OF_SAMPLE} AS "Comuna", count(*) AS n, min(ingreso) AS min,
       quantile_cont(ingreso, 0.25) AS q1, quantile_cont(ingreso, 0.5) AS median, avg(ingreso) AS mean,
       quantile_cont(ingreso, 0.75) AS q3, max(ingreso) AS max
FROM sample GROUP BY 1"""

INCOME_QUANTILES_BY_COMMUNE_SQL = f"""WITH {_ELIGIBLE_SQL}
SELECT {_COMMUNE_OF_SAMPLE} AS "Comuna", count(*) AS n, quantile_cont(ingreso, 0.25) AS q1,
       quantile_cont(ingreso, 0.5) AS median, quantile_cont(ingreso, 0.75) AS q3,
       quantile_cont(ingreso, 0.8) AS p80
FROM elig WHERE ({_COMMUNE_OF_SAMPLE}) IS NOT NULL GROUP BY 1"""

INCOME_DESIGN_MATRIX_SQL = f"""{_SAMPLE_SQL}
SELECT 1.0 AS intercept, educ, edad,
       CASE WHEN sexo = (SELECT level FROM levels WHERE code = 2) THEN 1.0 ELSE 0.0 END AS sexo2,
       tot_hog, ingreso
FROM sample"""
