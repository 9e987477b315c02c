"""Survey intake jobs: typed preparation, validation, deduplication and monitoring.

The intake table ``encuesta`` holds one row per person interview as delivered
by field teams: a person may have several versions (revisions) and a version
may be re-sent as an exact copy. Null and NaN both mean missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.codes import commune_code, is_missing, to_integer
from padron.operators.bands import (
    CONSTRAINT_BANDS,
    band_conditions,
    weighted_conditional_sums,
)
from padron.operators.frames import every_key
from padron.operators.joins import bounded_broadcast
from padron.session import output_path
from padron.sources.tables import census_tables, survey_table, write_table

PERSON_KEY = ["folio", "id_persona"]
LATE_AFTER_DAYS = 30
_DAY_MICROS = 86_400 * 1_000_000


def strip_labels(df: DataFrame, columns) -> DataFrame:
    """Drop value labels (field metadata) from ``columns``, keeping the codes."""
    for c in columns:
        df = df.withMetadata(c, {})
    return df


# ------------------------------------------------------------------- preparation

def prepare_survey(encuesta: DataFrame) -> DataFrame:
    """Typed person records for microsimulation; no row is dropped or imputed.

    ``esc`` is kept as it is; ``edad``, ``sexo``, ``e6a`` and ``ypc`` are
    truncated to 32-bit integers (null when missing or out of range) and
    ``Comuna`` is the first five digits of the stratum.
    """
    df = strip_labels(encuesta.select("estrato", "esc", "edad", "sexo", "e6a", "ypc"),
                      ["edad", "sexo", "e6a", "ypc"])
    return df.select("esc", *[to_integer(c).alias(c) for c in ("edad", "sexo", "e6a", "ypc")],
                     commune_code("estrato").alias("Comuna"))


def run_prepare_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared survey records, written partitioned by ``Comuna``."""
    prepared = prepare_survey(survey_table(spark, data_dir))
    return write_table(prepared, output_path(spark, "survey_prepared"), partition_by=["Comuna"])


def prepare_survey_cast_audit(encuesta: DataFrame) -> DataFrame:
    """Per source column: nulls, NaNs, out-of-range and fractional values."""
    columns = ["edad", "sexo", "e6a", "ypc", "estrato"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                      for c in columns])
    long = encuesta.select(F.explode(pairs).alias("_p")).select("_p.*")
    v = F.col("v")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    trunc = F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v))
    in_range = (trunc >= -(2 ** 31)) & (trunc <= 2 ** 31 - 1)
    audit = long.groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("n_null_in"),
        F.count_if(v.isNotNull() & F.isnan(v)).alias("n_nan"),
        F.count_if(finite & ~in_range).alias("n_out_of_range"),
        F.count_if(finite & in_range & (v != trunc)).alias("n_fraction"))
    return every_key(audit, "column_name", columns, zero=audit.columns[1:])


def run_prepare_survey_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_survey_cast_audit(survey_table(spark, data_dir))


# -------------------------------------------------------------------- validation

def validate_intake(encuesta: DataFrame, comunas: DataFrame) -> DataFrame:
    """Every intake row with ``reason``: null when valid, else why it is quarantined."""
    codes = bounded_broadcast(comunas.select(F.col("codigo_comuna").alias("_code"))
                              .distinct().withColumn("_known", F.lit(True)))
    tagged = encuesta.withColumn("_code", commune_code("estrato")).join(codes, "_code", "left")
    reason = (F.when(is_missing("estrato"), F.lit("estrato_missing"))
              .when(F.col("_known").isNull(), F.lit("commune_unknown")))
    return tagged.withColumn("reason", reason).drop("_code", "_known")


def run_survey_intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid intake rows; invalid ones go with a reason to ``survey_quarantine``."""
    encuesta = survey_table(spark, data_dir)
    comunas = census_tables(spark, data_dir, ["comunas"])["comunas"]
    tagged = validate_intake(encuesta, comunas)
    write_table(tagged.where(F.col("reason").isNotNull()),
                output_path(spark, "survey_quarantine"))
    return tagged.where(F.col("reason").isNull()).select(*encuesta.columns)


# ---------------------------------------------------------------- deduplication

def latest_records(encuesta: DataFrame, key=PERSON_KEY, version: str = "version") -> DataFrame:
    """One row per key: the row of highest version (exact re-sends collapse).

    Rows are shuffled and sorted once, by key. Rows tied on the version are
    identical copies; the other columns only make the choice repeatable.
    """
    others = [F.col(c).desc() for c in encuesta.columns if c not in key and c != version]
    newest = Window.partitionBy(*key).orderBy(F.col(version).desc(), *others)
    return (encuesta.withColumn("_newest", F.row_number().over(newest))
            .where("_newest = 1").drop("_newest"))


def run_survey_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_records(survey_table(spark, data_dir))


def survey_revision_diffs(encuesta: DataFrame) -> DataFrame:
    """Earlier and latest income and age of persons delivered in two or more versions.

    Re-sent copies first collapse to one row per (person, version), so the
    second aggregation sees each person's versions once.
    """
    per_version = encuesta.groupBy(*PERSON_KEY, "version").agg(
        F.first("ytot").alias("ytot"), F.first("edad").alias("edad"))
    snap = F.struct("version", "ytot", "edad")
    per_person = per_version.groupBy(*PERSON_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(snap).alias("_first"), F.max(snap).alias("_last"))
    return per_person.where(F.col("n_versions") >= 2).select(
        *PERSON_KEY, F.col("n_versions").cast("long").alias("n_versions"),
        F.col("_first.version").alias("first_version"),
        F.col("_last.version").alias("last_version"),
        F.col("_first.ytot").alias("ytot_first"), F.col("_last.ytot").alias("ytot_last"),
        F.col("_first.edad").alias("edad_first"), F.col("_last.edad").alias("edad_last"))


def run_survey_revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_revision_diffs(survey_table(spark, data_dir))


# -------------------------------------------------------------------- monitoring

def interview_midnight_micros(day: str | Column = "fecha_entrevista") -> Column:
    """Microseconds since the epoch at 00:00 UTC of the interview day."""
    d = F.col(day) if isinstance(day, str) else day
    return F.unix_date(d).cast("long") * F.lit(_DAY_MICROS)


def lag_days(received: str = "recibido_en", day: str = "fecha_entrevista") -> Column:
    """Days from the start of the interview day to reception, as a double."""
    return (F.unix_micros(F.col(received)) - interview_midnight_micros(day)) / F.lit(float(_DAY_MICROS))


def is_late(received: str = "recibido_en", day: str = "fecha_entrevista",
            days: int = LATE_AFTER_DAYS) -> Column:
    """Received ``days`` days or more after the interview day began."""
    return (F.unix_micros(F.col(received))
            >= interview_midnight_micros(day) + F.lit(days * _DAY_MICROS))


def survey_late_records(encuesta: DataFrame) -> DataFrame:
    """Rows received 30 days or more after their interview day; repeats kept."""
    return encuesta.where(is_late()).select(
        "folio", "id_persona", "version", "fecha_entrevista", "recibido_en",
        lag_days().alias("lag_days"))


def run_survey_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_late_records(survey_table(spark, data_dir))


def survey_intake_daily_counts(encuesta: DataFrame) -> DataFrame:
    """Per interview day: deliveries, persons, revisions, re-sends, reception span, late rows.

    Rows of one person and version are copies, so the counts need only the narrow delivery
    columns: rows add up per version, versions per person and persons per day.
    """
    day = ["fecha_entrevista"]
    versions = encuesta.groupBy(*day, *PERSON_KEY, "version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("recibido_en").alias("first_received"),
        F.max("recibido_en").alias("last_received"),
        F.count_if(is_late()).alias("n_late"))
    span = [F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received")]
    persons = versions.groupBy(*day, *PERSON_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.col("version") > 1, F.col("n_rows")).otherwise(0)).alias("n_revisions"),
        F.sum(F.col("n_rows") - 1).alias("n_resent"), *span, F.sum("n_late").alias("n_late"))
    return persons.groupBy(*day).agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_personas"),
        F.sum("n_revisions").alias("n_revisions"), F.sum("n_resent").alias("n_resent"), *span,
        F.sum("n_late").alias("n_late"))


def run_survey_intake_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_intake_daily_counts(survey_table(spark, data_dir))


def survey_commune_counts(encuesta: DataFrame, comunas: DataFrame) -> DataFrame:
    """Per commune code (null code for missing strata): rows, distinct folios, name."""
    per_folio = (encuesta.select(commune_code("estrato").alias("Comuna"), "folio")
                 .groupBy("Comuna", "folio").agg(F.count(F.lit(1)).alias("_c")))
    counts = per_folio.groupBy("Comuna").agg(F.sum("_c").cast("long").alias("n_rows"),
                                             F.count(F.lit(1)).alias("n_folios"))
    names = bounded_broadcast(comunas.select(F.col("codigo_comuna").alias("Comuna"), "nom_comuna"))
    return (counts.join(names, "Comuna", "left")
            .select("Comuna", "nom_comuna", "n_rows", "n_folios"))


def run_survey_commune_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    comunas = census_tables(spark, data_dir, ["comunas"])["comunas"]
    return survey_commune_counts(survey_table(spark, data_dir), comunas)


def survey_distinct_persons_approx(encuesta: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct interviewed persons per commune code.

    A person is the 64-bit hash of ``(folio, id_persona)``; the mergeable
    DataSketches HLL sketch (about 0.8% relative standard error at 14) is
    exact while a commune is small.
    """
    person = F.xxhash64("folio", "id_persona")
    return (encuesta.select(commune_code("estrato").alias("Comuna"), person.alias("_p"))
            .groupBy("Comuna")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_p", lg_config_k))
                 .cast("long").alias("n_personas_approx")))


def run_survey_distinct_persons_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_distinct_persons_approx(survey_table(spark, data_dir))


def survey_persons_per_commune(encuesta: DataFrame) -> DataFrame:
    """Distinct (folio, id_persona) per commune code; rows without a code left out."""
    coded = encuesta.select(commune_code("estrato").alias("codigo_comuna"), *PERSON_KEY) \
        .where(F.col("codigo_comuna").isNotNull())
    return (coded.groupBy("codigo_comuna", *PERSON_KEY).agg(F.count(F.lit(1)).alias("_c"))
            .groupBy("codigo_comuna").agg(F.count(F.lit(1)).alias("n_encuesta")))


def survey_census_commune_coverage(encuesta: DataFrame, tables) -> DataFrame:
    """Per commune: census persons beside survey persons and their ratio."""
    from padron.plans.census import commune_constraint_table

    census = commune_constraint_table(tables).groupBy("codigo_comuna").agg(
        F.sum("n_personas").cast("long").alias("n_censo"))
    survey = survey_persons_per_commune(encuesta)
    both = census.join(survey, "codigo_comuna", "full_outer")
    n_censo = F.coalesce("n_censo", F.lit(0)).cast("long")
    n_enc = F.coalesce("n_encuesta", F.lit(0)).cast("long")
    return both.select("codigo_comuna", n_censo.alias("n_censo"), n_enc.alias("n_encuesta"),
                       F.when(n_censo > 0, n_enc / n_censo).alias("share"))


def run_survey_census_commune_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_census_commune_coverage(survey_table(spark, data_dir),
                                          census_tables(spark, data_dir))




def survey_expanded_population(encuesta: DataFrame, tables) -> DataFrame:
    """Per commune code: current survey persons, their expanded population and census persons.

    The expansion factor ``expr`` of each person's latest version is summed,
    which is the population the survey represents; beside it stand the
    joined census persons, the margin a microsimulation is calibrated to.
    Codes present on either side appear (full outer join), zeros when absent.
    """
    from padron.plans.census import commune_constraint_table

    # Only the needed columns enter the version pick, so the scan reads just those.
    current = (latest_records(encuesta.select(*PERSON_KEY, "version", "estrato", "expr"))
               .select(commune_code("estrato").alias("codigo_comuna"), "expr"))
    survey_side = (current.where(F.col("codigo_comuna").isNotNull())
                   .groupBy("codigo_comuna")
                   .agg(F.count(F.lit(1)).alias("n_encuesta"), F.sum("expr").alias("poblacion_expandida")))
    census = commune_constraint_table(tables).groupBy("codigo_comuna").agg(
        F.sum("n_personas").cast("long").alias("n_censo"))
    both = survey_side.join(census, "codigo_comuna", "full_outer")
    n_censo = F.coalesce("n_censo", F.lit(0)).cast("long")
    expanded = F.coalesce("poblacion_expandida", F.lit(0.0))
    return both.select("codigo_comuna",
                       F.coalesce("n_encuesta", F.lit(0)).cast("long").alias("n_encuesta"),
                       expanded.alias("poblacion_expandida"), n_censo.alias("n_censo"),
                       F.when(n_censo > 0, expanded / n_censo).alias("ratio_expandida_censo"))


def run_survey_expanded_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_expanded_population(survey_table(spark, data_dir), census_tables(spark, data_dir))


def survey_commune_constraint_margins(encuesta: DataFrame) -> DataFrame:
    """Per commune code, the survey side of the constraint table.

    Each current survey person (latest version) weighs its expansion factor
    ``expr``; the thirteen census constraint bands are applied to the survey's
    age (``edad``), years of schooling (``esc``) and sex code (``sexo``) with
    the same bounds, overlaps included. Null and NaN values enter no band of
    their attribute. A microsimulation reweights survey persons until these
    margins meet the census counts of ``commune_constraint_table``. Persons
    whose stratum gives no commune code are left out, as in
    ``survey_expanded_population``.
    """
    known = {"p09": "edad", "escolaridad": "esc", "p08": "sexo"}
    # Only the needed columns enter the version pick, so the scan reads just those.
    current = latest_records(encuesta.select(*PERSON_KEY, "version", "estrato", "expr",
                                             *known.values()))
    typed = current.select(commune_code("estrato").alias("codigo_comuna"), "expr",
                           *[F.when(~is_missing(src), F.col(src)).alias(band_col)
                             for band_col, src in known.items()])
    typed = typed.where(F.col("codigo_comuna").isNotNull())
    totals = typed.groupBy("codigo_comuna").agg(
        F.count(F.lit(1)).alias("n_encuesta"), F.sum("expr").alias("poblacion_expandida"))
    bands = weighted_conditional_sums(typed, ["codigo_comuna"],
                                      band_conditions(CONSTRAINT_BANDS), "expr")
    return totals.join(bands, "codigo_comuna").select(
        "codigo_comuna", "n_encuesta", "poblacion_expandida",
        *[b.name for b in CONSTRAINT_BANDS])


def run_survey_commune_constraint_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_commune_constraint_margins(survey_table(spark, data_dir))


# ------------------------------------------------------ SQL statements of the results
# DuckDB statements over views named like the tables, stating what the survey
# jobs return; the tests compare each job with its statement.


def _int_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) "
            f"AND trunc({x}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(trunc({x}) AS INTEGER) END")


COMMUNE_CODE_SQL = ("CASE WHEN estrato IS NOT NULL AND NOT isnan(estrato) THEN "
                    "TRY_CAST(substr(CAST(CAST(trunc(estrato) AS HUGEINT) AS VARCHAR), 1, 5) "
                    "AS INTEGER) END")

PREPARE_SURVEY_SQL = (
    f"SELECT esc, {_int_sql('edad')} AS edad, {_int_sql('sexo')} AS sexo, "
    f"{_int_sql('e6a')} AS e6a, {_int_sql('ypc')} AS ypc, {COMMUNE_CODE_SQL} AS \"Comuna\" "
    "FROM encuesta")


def _audit_sql(col: str) -> str:
    finite = f"({col} IS NOT NULL AND NOT isnan({col}) AND NOT isinf({col}))"
    inr = f"trunc({col}) BETWEEN -2147483648 AND 2147483647"
    return (f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS n_null_in, "
            f"count(*) FILTER (WHERE isnan({col})) AS n_nan, "
            f"count(*) FILTER (WHERE {finite} AND NOT ({inr})) AS n_out_of_range, "
            f"count(*) FILTER (WHERE {finite} AND {inr} AND {col} <> trunc({col})) AS n_fraction "
            "FROM encuesta")


PREPARE_SURVEY_CAST_AUDIT_SQL = "\nUNION ALL ".join(
    _audit_sql(c) for c in ("edad", "sexo", "e6a", "ypc", "estrato"))

SURVEY_INTAKE_LOAD_SQL = (
    f"SELECT * FROM encuesta WHERE estrato IS NOT NULL AND NOT isnan(estrato) "
    f"AND ({COMMUNE_CODE_SQL}) IN (SELECT codigo_comuna FROM comunas)")

SURVEY_LATEST_RECORDS_SQL = """
SELECT DISTINCT * FROM encuesta e
WHERE version = (SELECT max(version) FROM encuesta x
                 WHERE x.folio = e.folio AND x.id_persona = e.id_persona)"""

SURVEY_REVISION_DIFFS_SQL = """
WITH v AS (SELECT DISTINCT folio, id_persona, version, ytot, edad FROM encuesta),
k AS (SELECT folio, id_persona, count(*) AS n_versions, min(version) AS lo, max(version) AS hi
      FROM v GROUP BY folio, id_persona HAVING count(*) >= 2)
SELECT k.folio, k.id_persona, k.n_versions, k.lo AS first_version, k.hi AS last_version,
       a.ytot AS ytot_first, b.ytot AS ytot_last, a.edad AS edad_first, b.edad AS edad_last
FROM k JOIN v a ON a.folio = k.folio AND a.id_persona = k.id_persona AND a.version = k.lo
       JOIN v b ON b.folio = k.folio AND b.id_persona = k.id_persona AND b.version = k.hi"""

_MIDNIGHT_SQL = "CAST(fecha_entrevista AS TIMESTAMP)"
_LATE_SQL = f"(CAST(recibido_en AS TIMESTAMP) >= {_MIDNIGHT_SQL} + INTERVAL 30 DAY)"

SURVEY_LATE_RECORDS_SQL = f"""
SELECT folio, id_persona, version, fecha_entrevista, recibido_en,
       (epoch_us(CAST(recibido_en AS TIMESTAMP)) - epoch_us({_MIDNIGHT_SQL})) / 86400000000.0 AS lag_days
FROM encuesta WHERE {_LATE_SQL}"""

SURVEY_INTAKE_DAILY_COUNTS_SQL = f"""
SELECT fecha_entrevista, count(*) AS n_rows,
  count(DISTINCT (folio, id_persona)) AS n_personas,
  count(*) FILTER (WHERE version > 1) AS n_revisions,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encuesta d
                                    WHERE d.fecha_entrevista = e.fecha_entrevista)) AS n_resent,
  min(recibido_en) AS first_received, max(recibido_en) AS last_received,
  count(*) FILTER (WHERE {_LATE_SQL}) AS n_late
FROM encuesta e GROUP BY fecha_entrevista"""

SURVEY_COMMUNE_COUNTS_SQL = f"""
WITH s AS (SELECT {COMMUNE_CODE_SQL} AS code, folio FROM encuesta)
SELECT s.code AS "Comuna", c.nom_comuna, count(*) AS n_rows, count(DISTINCT s.folio) AS n_folios
FROM s LEFT JOIN comunas c ON c.codigo_comuna = s.code
GROUP BY s.code, c.nom_comuna"""

SURVEY_CENSUS_COMMUNE_COVERAGE_SQL = f"""
WITH census AS (
  SELECT c.codigo_comuna, count(*) AS n_censo
  FROM personas p JOIN hogares h ON p.hogar_ref_id = h.hogar_ref_id
  JOIN viviendas v ON h.vivienda_ref_id = v.vivienda_ref_id
  JOIN zonas z ON v.zonaloc_ref_id = z.zonaloc_ref_id
  JOIN comunas c ON z.codigo_comuna = c.codigo_comuna GROUP BY c.codigo_comuna),
survey AS (
  SELECT {COMMUNE_CODE_SQL} AS codigo_comuna, count(DISTINCT (folio, id_persona)) AS n_encuesta
  FROM encuesta WHERE ({COMMUNE_CODE_SQL}) IS NOT NULL GROUP BY 1)
SELECT coalesce(census.codigo_comuna, survey.codigo_comuna) AS codigo_comuna,
       coalesce(n_censo, 0) AS n_censo, coalesce(n_encuesta, 0) AS n_encuesta,
       CASE WHEN coalesce(n_censo, 0) > 0 THEN coalesce(n_encuesta, 0) / n_censo END AS share
FROM census FULL OUTER JOIN survey ON census.codigo_comuna = survey.codigo_comuna"""

SURVEY_EXPANDED_POPULATION_SQL = f"""
WITH cur AS ({SURVEY_LATEST_RECORDS_SQL}),
s AS (SELECT {COMMUNE_CODE_SQL} AS codigo_comuna, count(*) AS n_encuesta,
             sum(expr) AS poblacion_expandida
      FROM cur WHERE ({COMMUNE_CODE_SQL}) IS NOT NULL GROUP BY 1),
c AS (
  SELECT c.codigo_comuna, count(*) AS n_censo
  FROM personas p JOIN hogares h ON p.hogar_ref_id = h.hogar_ref_id
  JOIN viviendas v ON h.vivienda_ref_id = v.vivienda_ref_id
  JOIN zonas z ON v.zonaloc_ref_id = z.zonaloc_ref_id
  JOIN comunas c ON z.codigo_comuna = c.codigo_comuna GROUP BY c.codigo_comuna)
SELECT coalesce(s.codigo_comuna, c.codigo_comuna) AS codigo_comuna,
       coalesce(n_encuesta, 0) AS n_encuesta, coalesce(poblacion_expandida, 0.0) AS poblacion_expandida,
       coalesce(n_censo, 0) AS n_censo,
       CASE WHEN coalesce(n_censo, 0) > 0 THEN coalesce(poblacion_expandida, 0.0) / n_censo END
         AS ratio_expandida_censo
FROM s FULL OUTER JOIN c ON s.codigo_comuna = c.codigo_comuna"""

SURVEY_COMMUNE_CONSTRAINT_MARGINS_SQL = f"""
WITH cur AS ({SURVEY_LATEST_RECORDS_SQL}),
t AS (SELECT {COMMUNE_CODE_SQL} AS codigo_comuna, expr,
             CASE WHEN NOT isnan(edad) THEN edad END AS a,
             CASE WHEN NOT isnan(esc) THEN esc END AS e,
             CASE WHEN NOT isnan(sexo) THEN sexo END AS s
      FROM cur)
SELECT codigo_comuna, count(*) AS n_encuesta, sum(expr) AS poblacion_expandida,
  coalesce(sum(expr) FILTER (WHERE a < 30), 0.0) AS edad_menor_30,
  coalesce(sum(expr) FILTER (WHERE a BETWEEN 30 AND 40), 0.0) AS edad_30_40,
  coalesce(sum(expr) FILTER (WHERE a BETWEEN 40 AND 50), 0.0) AS edad_40_50,
  coalesce(sum(expr) FILTER (WHERE a BETWEEN 50 AND 60), 0.0) AS edad_50_60,
  coalesce(sum(expr) FILTER (WHERE a BETWEEN 60 AND 70), 0.0) AS edad_60_70,
  coalesce(sum(expr) FILTER (WHERE a BETWEEN 70 AND 80), 0.0) AS edad_70_80,
  coalesce(sum(expr) FILTER (WHERE a > 80), 0.0) AS edad_mayor_80,
  coalesce(sum(expr) FILTER (WHERE e = 0), 0.0) AS esc_0,
  coalesce(sum(expr) FILTER (WHERE e BETWEEN 1 AND 8), 0.0) AS esc_1_8,
  coalesce(sum(expr) FILTER (WHERE e BETWEEN 8 AND 12), 0.0) AS esc_8_12,
  coalesce(sum(expr) FILTER (WHERE e > 12), 0.0) AS esc_mayor_12,
  coalesce(sum(expr) FILTER (WHERE s = 1), 0.0) AS sexo_m,
  coalesce(sum(expr) FILTER (WHERE s = 2), 0.0) AS sexo_f
FROM t WHERE codigo_comuna IS NOT NULL GROUP BY codigo_comuna"""
