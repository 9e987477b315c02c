"""Incomes of households and how the survey's mean income settled while rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.codes import is_missing
from padron.operators.joins import bounded_broadcast
from padron.operators.running import running_totals
from padron.plans.survey import PERSON_KEY, latest_records
from padron.sources.tables import survey_table

MICROS_PER_DAY = 86_400_000_000


def _known(column: str):
    return F.when(~is_missing(column), F.col(column))


def household_income(encuesta: DataFrame) -> DataFrame:
    """Per-capita income of every household from its members' latest incomes.

    A missing income takes the lower median of the persons with the same sex, education and age
    decade, where missing values are alike. ``stale`` marks households whose stated per-capita
    income no longer agrees with their members' incomes.
    """
    cell = F.struct(_known("sexo").alias("sexo"), _known("educ").alias("educ"), F.floor(_known("edad") / 10).alias("decade"))
    persons = latest_records(encuesta.select(*PERSON_KEY, "version", "sexo", "educ", "edad", "ytot", "ypc", "tot_hog")).select(
        "folio", cell.alias("cell"), *(_known(c).alias(c) for c in ("ytot", "ypc", "tot_hog")))
    values = persons.where("ytot IS NOT NULL").groupBy("cell", "ytot").agg(F.count("*").alias("n"))
    medians = (running_totals(values, "ytot", {"up_to": "n"}, ["cell"])
               .join(bounded_broadcast(values.groupBy("cell").agg(F.sum("n").alias("all"))), "cell")
               .where(2 * F.col("up_to") >= F.col("all")).groupBy("cell").agg(F.min("ytot").alias("median")))
    filled = persons.join(bounded_broadcast(medians), "cell", "left").withColumn("income", F.coalesce("ytot", "median"))
    homes = filled.groupBy("folio").agg(
        F.count("*").alias("n_personas"), F.count_if(F.col("ytot").isNull() & F.col("median").isNotNull()).alias("n_imputed"),
        F.max("ypc").alias("ypc_stated"), F.count("income").alias("_known"), F.sum("income").alias("_sum"),
        F.min("tot_hog").alias("_low"), F.max("tot_hog").alias("_high"))
    n = F.col("n_personas")
    whole = (F.col("_known") == n) & F.coalesce((F.col("_low") == n) & (F.col("_high") == n), F.lit(True))
    return homes.withColumn("ypc", F.when(whole, F.col("_sum") / n)).select(
        "folio", "n_personas", "n_imputed", "ypc_stated", "ypc",
        F.when(F.col("n_imputed") == 0, F.abs(F.col("ypc") - F.col("ypc_stated")) >= 1).alias("stale"))


def income_as_known(encuesta: DataFrame) -> DataFrame:
    """Per day of reception (UTC), the survey's weighted mean income as it stood at the day's end.

    Each row that becomes its person's highest version adds what it changes: its own part of the
    sums less that of the version before. Days then add up, so no day goes through the survey again.
    """
    counts = ~is_missing("ytot") & ~is_missing("expr") & (F.abs("ytot") < float("inf")) & (F.col("expr") > 0) & (
        F.col("expr") < float("inf"))
    parts = {"income": F.when(counts, 1).otherwise(0), "weight": F.when(counts, F.col("expr")).otherwise(0.0),
             "sum": F.when(counts, F.col("expr") * F.col("ytot")).otherwise(0.0)}
    rows = encuesta.select(
        *PERSON_KEY, F.floor(F.unix_micros("recibido_en") / F.lit(MICROS_PER_DAY)).cast("int").alias("day"),
        F.struct("version", *(v.alias(k) for k, v in parts.items())).alias("row"))
    earlier = Window.partitionBy(*PERSON_KEY).orderBy("day", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("best", F.max("row").over(earlier))
    newer = F.col("best").isNull() | (F.col("row.version") > F.col("best.version"))
    change = {k: F.sum(F.when(newer, F.col(f"row.{k}") - F.coalesce(f"best.{k}", F.lit(0)))) for k in parts}
    days = rows.groupBy("day").agg(F.count("*").alias("n_received"), F.count_if(F.col("best").isNull()).alias("persons"),
                                   *(v.alias(k) for k, v in change.items()))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    total = {k: F.coalesce(F.sum(k).over(so_far), F.lit(0)) for k in ("persons", *parts)}
    return days.select(
        F.date_from_unix_date("day").alias("dia"), "n_received", total["persons"].alias("n_personas"),
        total["income"].alias("n_income"), F.when(total["income"] > 0, total["sum"] / total["weight"]).alias("ytot_mean"))


def run_household_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_income(survey_table(spark, data_dir))


def run_income_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_as_known(survey_table(spark, data_dir))


# ------------------------------------------------------- the same results in DuckDB SQL

HOUSEHOLD_INCOME_SQL = """
WITH latest AS (
  SELECT folio, CASE WHEN NOT isnan(sexo) THEN sexo END AS sexo, CASE WHEN NOT isnan(educ) THEN educ END AS educ,
    CASE WHEN NOT isnan(edad) THEN floor(edad / 10) END AS decade, CASE WHEN NOT isnan(ytot) THEN ytot END AS ytot,
    CASE WHEN NOT isnan(ypc) THEN ypc END AS ypc, CASE WHEN NOT isnan(tot_hog) THEN tot_hog END AS tot_hog
  FROM encuesta QUALIFY row_number() OVER (PARTITION BY folio, id_persona ORDER BY version DESC) = 1),
filled AS (
  SELECT *, quantile_disc(ytot, 0.5) OVER (PARTITION BY sexo, educ, decade) AS median FROM latest),
homes AS (
  SELECT folio, count(*) AS n_personas, count(CASE WHEN ytot IS NULL AND median IS NOT NULL THEN 1 END) AS n_imputed, max(ypc) AS ypc_stated,
    CASE WHEN count(coalesce(ytot, median)) = count(*) AND coalesce(min(tot_hog) = count(*) AND max(tot_hog) = count(*), true)
      THEN sum(coalesce(ytot, median)) / count(*) END AS ypc
  FROM filled GROUP BY folio)
SELECT *, CASE WHEN n_imputed = 0 THEN abs(ypc - ypc_stated) >= 1 END AS stale FROM homes
"""

INCOME_AS_KNOWN_SQL = """
WITH received AS (SELECT *, CAST(recibido_en AS DATE) AS dia FROM encuesta),
days AS (SELECT dia, count(*) AS n_received FROM received GROUP BY dia),
known AS (
  SELECT d.dia, n_received, ytot, expr, isfinite(ytot) AND isfinite(expr) AND expr > 0 AS counts
  FROM days d JOIN received r ON r.dia <= d.dia
  QUALIFY row_number() OVER (PARTITION BY d.dia, folio, id_persona ORDER BY version DESC) = 1)
SELECT dia, any_value(n_received) AS n_received, count(*) AS n_personas, count(CASE WHEN counts THEN 1 END) AS n_income,
  sum(ytot * expr) FILTER (counts) / sum(expr) FILTER (counts) AS ytot_mean
FROM known GROUP BY dia
"""
