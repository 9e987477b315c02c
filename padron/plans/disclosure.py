"""Survey records that can be published without singling anyone out."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.codes import commune_code, is_missing, to_integer
from padron.operators.joins import bounded_broadcast
from padron.plans import hierarchy
from padron.plans.survey import PERSON_KEY, latest_records
from padron.session import output_path
from padron.sources.tables import census_tables, survey_table, write_table

#: Census persons who must look like a published record.
ALIKE = 5
#: Columns that may be blanked, the first one first.
BLANKED = ("tot_hog", "esc", "edad")


def _agree(values: Mapping[str, Column], other: str) -> Column:
    """Whether a ``record`` with these ``values`` and a row of ``other`` are alike; null agrees with null only."""
    agree = [F.col(f"record.{c}") == F.col(f"{other}.{c}") for c in ("Comuna", "sexo")]
    return reduce(and_, agree + [v.eqNullSafe(F.col(f"{other}.{c}")) for c, v in values.items()])


def census_likeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``ALIKE`` or more census persons per commune, sex and known values, for every choice of columns to compare.

    A column of ``BLANKED`` is null in the rows that do not compare it. A copied household
    record counts once.
    """
    persons = hierarchy.household_groups(tables["personas"], ["p08", "p09", "escolaridad"])
    sizes = hierarchy.household_counts(tables["personas"], {}, "size")
    homes = tables["hogares"].select("hogar_ref_id", "vivienda_ref_id").dropDuplicates(["hogar_ref_id"])
    dwellings = (tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id")
                 .join(bounded_broadcast(hierarchy.zone_dimension(tables, ["zonaloc_ref_id", "codigo_comuna"])), "zonaloc_ref_id")
                 .drop("zonaloc_ref_id"))
    places = (homes.join(dwellings, "vivienda_ref_id").join(sizes, "hogar_ref_id")
              .select("hogar_ref_id", "codigo_comuna", "size"))
    cells = persons.join(places, "hogar_ref_id").groupBy(
        F.col("codigo_comuna").alias("Comuna"), F.col("p08").alias("sexo"), F.col("size").cast("double").alias("tot_hog"),
        F.col("escolaridad").cast("double").alias("esc"), F.col("p09").alias("edad")).agg(F.sum("n").alias("n"))
    every = 2 ** len(BLANKED) - 1
    # With all columns compared a cell is complete, so the many small ones need not be summed again.
    chosen = cells.withColumn("pattern", F.explode(F.sequence(F.lit(0), F.lit(every)))).where(
        (F.col("pattern") < every) | (F.col("n") >= ALIKE))
    for i, c in enumerate(BLANKED):
        compared = F.col("pattern").bitwiseAND(2 ** i) > 0
        chosen = chosen.where(~compared | F.col(c).isNotNull()).withColumn(c, F.when(compared, F.col(c)))
    return chosen.groupBy("Comuna", "sexo", *BLANKED).agg(F.sum("n").alias("n")).where(F.col("n") >= ALIKE)


def public_microdata(encuesta: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Current survey persons without keys, blanked until ``ALIKE`` census persons agree with each.

    Household size, then schooling, then age are blanked; records unsafe even then are left
    out. A missing or blanked value agrees with everything. ``n_blanked`` counts the steps.
    """
    amounts = ("expr", "ytot", "ypc")
    persons = latest_records(encuesta.select(*PERSON_KEY, "version", "estrato", "edad", "sexo", "esc", "tot_hog", *amounts))
    records = persons.select(
        commune_code("estrato").alias("Comuna"), to_integer("sexo").alias("sexo"), to_integer("edad").alias("edad"),
        *(F.when(~is_missing(c), F.col(c)).alias(c) for c in ("esc", "tot_hog", *amounts))).where(
        "Comuna IS NOT NULL AND sexo IS NOT NULL")
    tried = records.select("Comuna", "sexo", *BLANKED).distinct().withColumn(
        "n_blanked", F.explode(F.sequence(F.lit(0), F.lit(len(BLANKED)))))
    kept = {c: F.when(F.col("n_blanked") <= i, F.col(f"record.{c}")) for i, c in enumerate(BLANKED)}
    safe = (tried.alias("record").join(census_likeness(tables).alias("census"), _agree(kept, "census"))
            .groupBy(*(f"record.{c}" for c in ("Comuna", "sexo", *BLANKED))).agg(F.min("n_blanked").alias("n_blanked")))
    whole = {c: F.col(f"record.{c}") for c in BLANKED}
    return records.alias("record").join(safe.alias("safe"), _agree(whole, "safe")).select(
        "record.Comuna", "record.sexo", *(kept[c].alias(c) for c in ("edad", "esc", "tot_hog")), *amounts, "n_blanked")


def run_public_microdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records to publish, written as ``survey_public_microdata``."""
    released = public_microdata(survey_table(spark, data_dir), census_tables(spark, data_dir))
    return write_table(released, output_path(spark, "survey_public_microdata"))


# ------------------------------------------------------- the same result in DuckDB SQL

PUBLIC_MICRODATA_SQL = """
WITH census AS (
  SELECT codigo_comuna AS Comuna, p08 AS sexo, p09 AS edad, escolaridad AS esc, size AS tot_hog, count(*) AS n
  FROM personas JOIN (SELECT DISTINCT hogar_ref_id, vivienda_ref_id FROM hogares) USING (hogar_ref_id)
  JOIN viviendas USING (vivienda_ref_id) JOIN zonas USING (zonaloc_ref_id) JOIN comunas USING (codigo_comuna)
  JOIN (SELECT hogar_ref_id, count(*) AS size FROM personas GROUP BY ALL) USING (hogar_ref_id) GROUP BY ALL),
latest AS (
  SELECT row_number() OVER () AS id,
    CASE WHEN NOT isnan(estrato) THEN TRY_CAST(substr(CAST(CAST(trunc(estrato) AS BIGINT) AS VARCHAR), 1, 5) AS INTEGER) END AS Comuna,
    TRY_CAST(trunc(sexo) AS INTEGER) AS sexo, TRY_CAST(trunc(edad) AS INTEGER) AS edad,
    CASE WHEN NOT isnan(esc) THEN esc END AS esc, CASE WHEN NOT isnan(tot_hog) THEN tot_hog END AS tot_hog,
    CASE WHEN NOT isnan(expr) THEN expr END AS expr, CASE WHEN NOT isnan(ytot) THEN ytot END AS ytot,
    CASE WHEN NOT isnan(ypc) THEN ypc END AS ypc
  FROM (FROM encuesta QUALIFY row_number() OVER (PARTITION BY folio, id_persona ORDER BY version DESC) = 1)),
tried AS (
  SELECT l.* REPLACE (CASE WHEN k < 1 THEN tot_hog END AS tot_hog, CASE WHEN k < 2 THEN esc END AS esc,
    CASE WHEN k < 3 THEN edad END AS edad), CAST(k AS INTEGER) AS n_blanked
  FROM latest l, range(4) steps(k)),
safe AS (
  SELECT t.id, t.n_blanked FROM tried t JOIN census c ON c.Comuna = t.Comuna AND c.sexo = t.sexo
    AND (t.edad IS NULL OR c.edad = t.edad) AND (t.esc IS NULL OR c.esc = t.esc) AND (t.tot_hog IS NULL OR c.tot_hog = t.tot_hog)
  GROUP BY ALL HAVING sum(c.n) >= 5)
SELECT Comuna, sexo, edad, esc, tot_hog, expr, ytot, ypc, n_blanked
FROM tried JOIN (SELECT id, min(n_blanked) AS n_blanked FROM safe GROUP BY id) USING (id, n_blanked)
"""
