"""What the survey says about people: simulation input, occupations and sampling errors.

All jobs start from the current survey: the latest version of every person, re-sent copies
dropped. Null and NaN both mean missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.codes import commune_code, is_missing, to_integer
from padron.functions.text import clean_name
from padron.operators.joins import bounded_broadcast
from padron.operators.quantiles import grouped_quantiles
from padron.operators.running import running_totals
from padron.plans.survey import PERSON_KEY, latest_records
from padron.session import share_library
from padron.sources.tables import survey_table

#: Schooling code of persons who do not know it.
SCHOOLING_UNKNOWN = 99
#: Share of a total by which its parts may miss it through rounding.
ROUNDING = 1e-11


def _current(encuesta: DataFrame, *columns: str) -> DataFrame:
    return latest_records(encuesta.select(*PERSON_KEY, "version", *columns))


def _finite(column: str) -> Column:
    return ~is_missing(column) & (F.abs(column) < float("inf"))


def microsim_persons(encuesta: DataFrame) -> DataFrame:
    """Complete survey persons for a microsimulation, with missing schooling filled in.

    Missing years of schooling take the lower median of the persons with the same schooling
    code; an unknown code neither gives nor receives. Persons who still lack a value, a sex
    of 1 or 2 or a positive expansion factor are left out.
    """
    persons = _current(encuesta, "estrato", "expr", "esc", "edad", "sexo", "e6a", "ypc").select(
        *PERSON_KEY, commune_code("estrato").alias("Comuna"), "expr",
        *[to_integer(c).alias(c) for c in ("edad", "sexo", "ypc", "e6a")],
        F.when(~is_missing("esc"), F.col("esc")).alias("esc"))
    values = persons.where(F.col("esc").isNotNull() & (F.col("e6a") != SCHOOLING_UNKNOWN)).groupBy(
        "e6a", "esc").agg(F.count("*").alias("n"))
    code = Window.partitionBy("e6a")
    up_to = F.sum("n").over(code.orderBy("esc"))
    medians = (values.select("e6a", "esc", (2 * up_to >= F.sum("n").over(code)).alias("reached"))
               .where("reached").groupBy("e6a").agg(F.min("esc").alias("_median")))
    filled = persons.join(bounded_broadcast(medians), "e6a", "left").select(
        *PERSON_KEY, "Comuna", "expr", "edad", "sexo", F.coalesce("esc", "_median").alias("esc"),
        F.col("esc").isNull().alias("esc_imputed"), "ypc")
    return filled.dropna(subset=["Comuna", "edad", "sexo", "esc", "ypc"]).where(
        F.col("sexo").isin(1, 2) & ~is_missing("expr") & (F.col("expr") > 0))


def income_by_occupation(encuesta: DataFrame) -> DataFrame:
    """Persons, spellings and median positive income per occupation in one spelling.

    Texts that differ only in case, white space or Unicode form are one occupation.
    """
    share_library(encuesta.sparkSession)
    persons = _current(encuesta, "oficio", "ytot").where(F.col("oficio").isNotNull()).select(
        F.lower(clean_name("oficio")).alias("oficio"), F.col("oficio").alias("typed"),
        F.when(~is_missing("ytot") & (F.col("ytot") > 0), F.col("ytot")).alias("income")).where("oficio != ''")
    # Counting per spelling first keeps a very common occupation out of a single task.
    counts = (persons.groupBy("oficio", "typed").agg(F.count("*").alias("n"), F.count("income").alias("paid"))
              .groupBy("oficio").agg(F.sum("n").alias("n_personas"), F.count("*").alias("n_spellings"),
                                     F.sum("paid").alias("n_income")))
    medians = grouped_quantiles(persons.where("income is not null"), "income", [0.5], ["oficio"]).select(
        "oficio", F.col("value").alias("median_income"))
    return counts.join(medians, "oficio", "left")


def commune_income_sampling_error(encuesta: DataFrame) -> DataFrame:
    """Weighted mean per-capita income per commune with its standard error.

    Households are drawn within strata, so the error comes from how the households of a
    stratum differ (linearised ratio estimator). Strata of one household add nothing; the
    error is null where a commune has no other strata.
    """
    persons = _current(encuesta, "estrato", "expr", "ypc").withColumn("Comuna", commune_code("estrato")).where(
        F.col("Comuna").isNotNull() & _finite("ypc") & _finite("expr") & (F.col("expr") > 0))
    households = persons.groupBy("Comuna", "estrato", "folio").agg(
        F.count("*").alias("n"), F.sum("expr").alias("w"), F.sum(F.col("expr") * F.col("ypc")).alias("wy"))
    communes = households.groupBy("Comuna").agg(
        F.sum("n").alias("n"), F.count_distinct("folio").alias("n_households"), F.sum("w").alias("_total"),
        (F.sum("wy") / F.sum("w")).alias("ypc_mean"))
    apart = (F.col("wy") - F.col("ypc_mean") * F.col("w")) / F.col("_total")
    strata = (households.select("Comuna", "estrato", "w", "wy")
              .join(bounded_broadcast(communes.select("Comuna", "_total", "ypc_mean")), "Comuna")
              .groupBy("Comuna", "estrato").agg(F.count("*").alias("m"), F.var_samp(apart).alias("v")))
    errors = strata.groupBy("Comuna").agg(
        F.count("*").alias("n_strata"), F.sqrt(F.sum(F.when(F.col("m") > 1, F.col("m") * F.col("v")))).alias("std_error"))
    return communes.join(errors, "Comuna").select(
        "Comuna", "n", "n_households", "n_strata", "ypc_mean", "std_error",
        F.when(F.col("ypc_mean") != 0, F.col("std_error") / F.col("ypc_mean")).alias("cv"))


def income_inequality(encuesta: DataFrame) -> DataFrame:
    """Weighted mean, deciles and Gini coefficient of per-capita income, per commune and overall.

    Every person stands for as many as their expansion factor says. Persons without a finite
    income of 0 or more or a positive factor are left out. The row without a commune covers the
    whole survey. A decile is the smallest income at which that share of people is reached. The Gini
    coefficient is the mean difference between two people over twice the mean, null if that is 0.
    """
    persons = _current(encuesta, "estrato", "expr", "ypc").where(
        _finite("ypc") & (F.col("ypc") >= 0) & _finite("expr") & (F.col("expr") > 0))
    per_income = persons.groupBy(commune_code("estrato").alias("Comuna"), "ypc").agg(
        F.count("*").alias("n"), F.sum("expr").alias("w"))
    whole = per_income.groupBy(F.lit(None).cast("int").alias("Comuna"), "ypc").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    incomes = per_income.where("Comuna IS NOT NULL").union(whole).withColumn("wy", F.col("w") * F.col("ypc"))
    totals = incomes.groupBy(F.col("Comuna").alias("_of")).agg(
        F.sum("n").alias("_n"), F.sum("w").alias("_w"), F.sum("wy").alias("_wy"))
    ordered = running_totals(incomes, "ypc", {"people": "w", "income": "wy"}, by=["Comuna"]).join(
        bounded_broadcast(totals), F.col("Comuna").eqNullSafe(F.col("_of")))
    # Every pair once: each income's people against all poorer ones.
    apart = F.col("w") * (F.col("ypc") * (F.col("people") - F.col("w")) - (F.col("income") - F.col("wy")))
    deciles = [F.min(F.when(F.col("people") >= share * F.col("_w") * (1 - ROUNDING), F.col("ypc"))).alias(name)
               for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))]
    mean = F.first("_wy") / F.first("_w")
    return ordered.groupBy("Comuna").agg(
        F.first("_n").alias("n"), F.first("_w").alias("poblacion"), mean.alias("ypc_mean"), *deciles,
        F.when(mean != 0, F.sum(apart) / (F.first("_w") * F.first("_wy"))).alias("gini"))


def run_income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_inequality(survey_table(spark, data_dir))


def run_microsim_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return microsim_persons(survey_table(spark, data_dir))


def run_income_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_by_occupation(survey_table(spark, data_dir))


def run_commune_income_sampling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return commune_income_sampling_error(survey_table(spark, data_dir))


# ------------------------------------------------------- the same results in DuckDB SQL

_CURRENT_SQL = """
WITH latest AS (
  SELECT *, CASE WHEN NOT isnan(estrato)
      THEN TRY_CAST(substr(CAST(CAST(trunc(estrato) AS BIGINT) AS VARCHAR), 1, 5) AS INTEGER) END AS Comuna
  FROM encuesta
  QUALIFY row_number() OVER (PARTITION BY folio, id_persona ORDER BY version DESC) = 1)
"""

MICROSIM_PERSONS_SQL = _CURRENT_SQL + """
, typed AS (
  SELECT folio, id_persona, Comuna, expr, TRY_CAST(trunc(edad) AS INTEGER) AS edad,
    TRY_CAST(trunc(sexo) AS INTEGER) AS sexo, CASE WHEN NOT isnan(esc) THEN esc END AS esc,
    TRY_CAST(trunc(ypc) AS INTEGER) AS ypc, TRY_CAST(trunc(e6a) AS INTEGER) AS e6a
  FROM latest),
medians AS (
  SELECT e6a, quantile_disc(esc, 0.5) AS median FROM typed WHERE esc IS NOT NULL AND e6a <> 99 GROUP BY e6a)
SELECT folio, id_persona, Comuna, expr, edad, sexo, coalesce(esc, median) AS esc, esc IS NULL AS esc_imputed, ypc
FROM typed LEFT JOIN medians USING (e6a)
WHERE coalesce(esc, median) IS NOT NULL AND edad IS NOT NULL AND sexo IN (1, 2) AND ypc IS NOT NULL
  AND Comuna IS NOT NULL AND NOT isnan(expr) AND expr > 0
"""

INCOME_BY_OCCUPATION_SQL = _CURRENT_SQL + r"""
, named AS (
  SELECT lower(trim(regexp_replace(nfc_normalize(oficio), '\s+', ' ', 'g'))) AS name, oficio AS typed,
    CASE WHEN NOT isnan(ytot) AND ytot > 0 THEN ytot END AS income
  FROM latest WHERE oficio IS NOT NULL)
SELECT name AS oficio, count(*) AS n_personas, count(DISTINCT typed) AS n_spellings, count(income) AS n_income,
  quantile_cont(income, 0.5) AS median_income
FROM named WHERE name <> '' GROUP BY name
"""

COMMUNE_INCOME_SAMPLING_ERROR_SQL = _CURRENT_SQL + """
, persons AS (
  SELECT * FROM latest WHERE Comuna IS NOT NULL AND isfinite(ypc) AND isfinite(expr) AND expr > 0),
means AS (
  SELECT Comuna, count(*) AS n, count(DISTINCT folio) AS n_households, count(DISTINCT estrato) AS n_strata,
    sum(expr) AS total, sum(expr * ypc) / sum(expr) AS ypc_mean
  FROM persons GROUP BY Comuna),
households AS (
  SELECT Comuna, estrato, folio, sum(expr * (ypc - ypc_mean)) / any_value(total) AS z
  FROM persons JOIN means USING (Comuna) GROUP BY Comuna, estrato, folio),
strata AS (
  SELECT Comuna, CASE WHEN count(*) > 1 THEN count(*) * var_samp(z) END AS part
  FROM households GROUP BY Comuna, estrato),
errors AS (SELECT Comuna, sqrt(sum(part)) AS std_error FROM strata GROUP BY Comuna)
SELECT Comuna, n, n_households, n_strata, ypc_mean, std_error,
  CASE WHEN ypc_mean <> 0 THEN std_error / ypc_mean END AS cv
FROM means JOIN errors USING (Comuna)
"""

INCOME_INEQUALITY_SQL = _CURRENT_SQL + """
, persons AS (
  SELECT Comuna, ypc, expr FROM latest WHERE isfinite(ypc) AND ypc >= 0 AND isfinite(expr) AND expr > 0),
scoped AS (
  SELECT * FROM persons WHERE Comuna IS NOT NULL UNION ALL SELECT NULL, ypc, expr FROM persons),
incomes AS (
  SELECT Comuna, ypc, count(*) AS n, sum(expr) AS w FROM scoped GROUP BY Comuna, ypc),
reached AS (
  SELECT *, sum(w) OVER upto AS people, sum(w * ypc) OVER upto AS income, sum(w) OVER (PARTITION BY Comuna) AS total
  FROM incomes WINDOW upto AS (PARTITION BY Comuna ORDER BY ypc))
SELECT Comuna, CAST(sum(n) AS BIGINT) AS n, sum(w) AS poblacion, sum(w * ypc) / sum(w) AS ypc_mean,
  min(ypc) FILTER (people >= 0.1 * total * (1 - 1e-11)) AS p10,
  min(ypc) FILTER (people >= 0.5 * total * (1 - 1e-11)) AS p50,
  min(ypc) FILTER (people >= 0.9 * total * (1 - 1e-11)) AS p90,
  CASE WHEN sum(w * ypc) > 0 THEN sum(w * (ypc * people - income)) / (sum(w) * sum(w * ypc)) END AS gini
FROM reached GROUP BY Comuna
"""
