"""Census tabulation jobs: constraint tables, checks and audits.

Every job reads the five census tables with their declared schemas. Jobs
named ``run_*`` take ``(spark, data_dir)``, write their result table under
the session's output folder (replacing an earlier run) and return it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.operators.bands import (
    AGE_BANDS,
    CONSTRAINT_BANDS,
    DISJOINT_CONSTRAINT_BANDS,
    SCHOOLING_BANDS,
    SEX_BANDS,
    band_conditions,
)
from padron.functions.text import clean_name
from padron.operators.describe import histogram
from padron.operators.frames import merge_by_key, union_all
from padron.operators.joins import bounded_broadcast
from padron.operators.quantiles import quantile_columns
from padron.plans import hierarchy
from padron.session import checkpoint_root, output_path, share_library
from padron.sources.tables import census_tables, write_table

Tables = Mapping[str, DataFrame]

CONSTRAINT_COLUMNS = [b.name for b in CONSTRAINT_BANDS]


# ---------------------------------------------------------------- constraint tables

def zone_constraint_table(tables: Tables, bands=CONSTRAINT_BANDS) -> DataFrame:
    """Per zone: geocode (double), commune name and one person count per band."""
    return hierarchy.per_zone_table(tables, band_conditions(bands))


def run_zone_constraint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The microsimulation constraint table, written as ``zone_constraint_table``."""
    result = zone_constraint_table(census_tables(spark, data_dir))
    return write_table(result, output_path(spark, "zone_constraint_table"))


def run_zone_age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, persons in the seven (overlapping) age bands."""
    return zone_constraint_table(census_tables(spark, data_dir), AGE_BANDS)


def run_zone_schooling_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, persons in the four (overlapping) schooling bands."""
    return zone_constraint_table(census_tables(spark, data_dir), SCHOOLING_BANDS)


def run_zone_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, persons coded male (p08=1) and female (p08=2)."""
    return zone_constraint_table(census_tables(spark, data_dir), SEX_BANDS)


def run_zone_constraint_table_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint table whose bands do not overlap, for fitting to margins."""
    return zone_constraint_table(census_tables(spark, data_dir), DISJOINT_CONSTRAINT_BANDS)


def zone_constraint_totals_check(tables: Tables) -> DataFrame:
    """Per zone, band sums against known values plus doubly counted boundaries."""
    p09, esc, p08 = F.col("p09"), F.col("escolaridad"), F.col("p08")
    conditions = {
        "n_edad_known": p09.isNotNull(),
        "n_edad_boundary": p09.isin(40, 50, 60, 70),
        **band_conditions(AGE_BANDS),
        "n_esc_known": esc.isNotNull(),
        "n_esc_boundary": esc == 8,
        **band_conditions(SCHOOLING_BANDS),
        "n_sex_coded": p08.isin(1, 2),
    }
    counts = hierarchy.per_zone_table(tables, conditions, total="n_personas")
    age_sum = sum(F.col(b.name) for b in AGE_BANDS)
    esc_sum = sum(F.col(b.name) for b in SCHOOLING_BANDS)
    return (counts
            .withColumn("age_sum", age_sum)
            .withColumn("esc_sum", esc_sum)
            .select("geocodigo", "nom_comuna", "n_personas", "n_edad_known",
                    "n_edad_boundary", "age_sum", "n_esc_known", "n_esc_boundary",
                    "esc_sum", "n_sex_coded",
                    ((F.col("age_sum") == F.col("n_edad_known") + F.col("n_edad_boundary"))
                     & (F.col("esc_sum") == F.col("n_esc_known") + F.col("n_esc_boundary"))
                     ).alias("ok")))


def run_zone_constraint_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_constraint_totals_check(census_tables(spark, data_dir))


def commune_constraint_table(tables: Tables) -> DataFrame:
    """The constraint counts rolled up to communes, with the joined persons."""
    conditions = band_conditions(CONSTRAINT_BANDS)
    names = ["n_personas"] + CONSTRAINT_COLUMNS
    per_zone = hierarchy.zone_counts(tables, conditions, total="n_personas")
    return hierarchy.attach_zone_names(per_zone, tables, names,
                                       by=("codigo_comuna", "nom_comuna"))


def run_commune_constraint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return commune_constraint_table(census_tables(spark, data_dir))


# ------------------------------------------------------------------ enriched persons

def run_census_hierarchy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched persons, written partitioned by commune code."""
    persons = hierarchy.enriched_persons(census_tables(spark, data_dir))
    return write_table(persons, output_path(spark, "census_persons_enriched"),
                       partition_by=["codigo_comuna"])


# ------------------------------------------------------------- age distributions

def zone_age_quantiles(tables: Tables) -> DataFrame:
    """Per zone, exact type 7 quartiles of the age of joined persons."""
    counts = hierarchy.zone_value_counts(tables, "p09")
    q = quantile_columns(counts, "p09", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                         ["zonaloc_ref_id"], weight="c", materialize=True)
    return q.select("zonaloc_ref_id", F.col("n").cast("long").alias("n"), "q1", "median", "q3")


def run_zone_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_age_quantiles(census_tables(spark, data_dir))


def census_age_histogram(tables: Tables, bins: int = 40) -> DataFrame:
    """Equal-width age histogram of all joined persons, empty bins kept.

    The histogram reads its input for the range and again for the bins, so the persons per
    age (one row for each age) are written to the checkpoint folder first.
    """
    counts = hierarchy.zone_value_counts(tables, "p09")
    ages = counts.groupBy("p09").agg(F.sum("c").cast("long").alias("c"))
    checkpoint_root(ages.sparkSession)
    return histogram(ages.checkpoint(), "p09", bins, weight="c")


def run_census_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_age_histogram(census_tables(spark, data_dir))


# ----------------------------------------------------------------- age pyramid

PYRAMID_STEP = 5
PYRAMID_TOP = 85


def age_group(age: str = "p09", step: int = PYRAMID_STEP, top: int = PYRAMID_TOP) -> F.Column:
    """Lower bound of the ``step``-year age group, with ``top`` and over in one group."""
    a = F.col(age)
    return F.when(a.isNotNull(), F.least(F.floor(a / step) * step, F.lit(top)).cast("int"))


def commune_age_sex_pyramid(tables: Tables) -> DataFrame:
    """Joined persons per commune, five-year age group (85 and over last) and sex code.

    Persons with a known age and sex code 1 or 2 are counted per (household,
    age group, sex) before any join, so the largest household shrinks to a
    few rows; parent copies multiply counts as in the constraint table.
    """
    persons = (tables["personas"].where(F.col("p09").isNotNull() & F.col("p08").isin(1, 2))
               .select("hogar_ref_id", age_group().alias("edad_desde"),
                       F.col("p08").alias("sexo")))
    per_household = persons.groupBy("hogar_ref_id", "edad_desde", "sexo").agg(
        F.count(F.lit(1)).alias("n"))
    households = tables["hogares"].select("hogar_ref_id", "vivienda_ref_id")
    dwellings = tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id")
    per_zone = (per_household.join(households, "hogar_ref_id")
                .join(dwellings, "vivienda_ref_id")
                .groupBy("zonaloc_ref_id", "edad_desde", "sexo").agg(F.sum("n").alias("n")))
    zones = bounded_broadcast(hierarchy.zone_dimension(tables, ["zonaloc_ref_id", "codigo_comuna"]))
    return (per_zone.join(zones, "zonaloc_ref_id")
            .groupBy("codigo_comuna", "edad_desde", "sexo")
            .agg(F.sum("n").cast("long").alias("n_personas")))


def run_commune_age_sex_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    return commune_age_sex_pyramid(census_tables(spark, data_dir))


# -------------------------------------------------------------------- audits, checks

def commune_name_normalized(comunas: DataFrame) -> DataFrame:
    """Stored names beside display names (NFC, trimmed, single-spaced) and match keys."""
    nombre = clean_name("nom_comuna")
    return comunas.select("codigo_comuna", "nom_comuna", nombre.alias("nombre"),
                          F.lower(nombre).alias("nombre_clave"))


def run_commune_name_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    share_library(spark)
    return commune_name_normalized(census_tables(spark, data_dir, ["comunas"])["comunas"])


def census_code_audit(personas: DataFrame) -> DataFrame:
    """Frequency of every raw code of sex, age and schooling, nulls included."""
    variables = ["p08", "p09", "escolaridad"]
    stacked = personas.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("int").alias("value"))
        for v in variables])).alias("kv")).select("kv.*")
    return stacked.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))


def run_census_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_code_audit(census_tables(spark, data_dir, ["personas"])["personas"])


def household_sizes(personas: DataFrame) -> DataFrame:
    """Persons per household key (partial aggregation absorbs the largest household)."""
    return personas.groupBy("hogar_ref_id").agg(F.count(F.lit(1)).alias("n_personas"))


def household_size_counts(tables: Tables) -> DataFrame:
    """How many distinct household keys have each number of persons (0 included)."""
    keys = tables["hogares"].select("hogar_ref_id").distinct()
    sized = (keys.join(household_sizes(tables["personas"]), "hogar_ref_id", "left")
             .select(F.coalesce("n_personas", F.lit(0)).cast("long").alias("n_personas")))
    return sized.groupBy("n_personas").agg(F.count(F.lit(1)).alias("n_hogares"))


def run_household_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_size_counts(census_tables(spark, data_dir, ["personas", "hogares"]))


def zone_structure_counts(tables: Tables) -> DataFrame:
    """Per zone row: dwellings, household rows and joined persons, zeros kept."""
    zonas = tables["zonas"].select("zonaloc_ref_id", "geocodigo")
    dwellings = tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id")
    n_viv = dwellings.groupBy("zonaloc_ref_id").agg(F.count(F.lit(1)).alias("n_viviendas"))
    per_household = hierarchy.household_counts(tables["personas"], {}, total="n_personas")
    households = (tables["hogares"].select("hogar_ref_id", "vivienda_ref_id")
                  .join(per_household, "hogar_ref_id", "left")
                  .join(dwellings, "vivienda_ref_id"))
    n_hog = households.groupBy("zonaloc_ref_id").agg(
        F.count(F.lit(1)).alias("n_hogares"),
        F.sum(F.coalesce("n_personas", F.lit(0))).cast("long").alias("n_personas"))
    out = zonas.join(n_viv, "zonaloc_ref_id", "left").join(n_hog, "zonaloc_ref_id", "left")
    return out.select("zonaloc_ref_id", "geocodigo",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("n_viviendas", "n_hogares", "n_personas")])


def run_zone_structure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_structure_counts(census_tables(spark, data_dir,
                                               ["personas", "hogares", "viviendas", "zonas"]))


def zone_household_count_approx(tables: Tables, lg_config_k: int = 14) -> DataFrame:
    """Per zone with joined persons, a HyperLogLog estimate of distinct households.

    Households are first reduced to one row per key that has persons, so the
    sketch sees households, never individual persons; copies of a key hash
    alike and count once. The DataSketches HLL sketch (relative standard
    error about 1.04 / sqrt(2^lg_config_k), 0.8% at 14) keeps an exact list of
    hashes while a zone is small, so small counts are not distorted by
    register collisions; sketches merge across tasks.
    """
    keys = hierarchy.household_counts(tables["personas"], {}, total="n").select("hogar_ref_id")
    households = tables["hogares"].select("hogar_ref_id", "vivienda_ref_id")
    dwellings = tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id")
    rows = keys.join(households, "hogar_ref_id").join(dwellings, "vivienda_ref_id")
    est = rows.groupBy("zonaloc_ref_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hogar_ref_id", lg_config_k))
        .cast("long").alias("n_hogares_approx"))
    known = hierarchy.zone_dimension(tables, ["zonaloc_ref_id"]).distinct()
    return est.join(known, "zonaloc_ref_id", "left_semi")


def run_zone_household_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_household_count_approx(census_tables(spark, data_dir))


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct values of the first column and repeated whole rows of a table.

    Whole rows can only repeat within one value of the first column, so the
    table is shuffled on that column alone (partial counts per value), and
    only the rows whose value occurs more than once are compared whole. Those
    rows are picked with a broadcast of their values when the values are
    checked to be few, so a table whose first column is a key never shuffles
    its other columns.
    """
    first = df.columns[0]
    label = F.lit(name).alias("table_name")
    per_value = df.groupBy(first).agg(F.count(F.lit(1)).alias("c"))
    totals = per_value.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_if(F.col(first).isNotNull()).alias("n_keys"),
        F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("long")
        .alias("_sharing")).select(label, "n_rows", "n_keys", "_sharing")
    shared_values = bounded_broadcast(
        per_value.where(F.col("c") > 1).select(F.col(first).alias("_v")), materialize=True)
    sharing_rows = df.join(shared_values, F.col(first).eqNullSafe(F.col("_v")), "left_semi")
    distinct_sharing = (sharing_rows.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
                        .select(label, "_distinct"))
    return merge_by_key(["table_name"], [totals, distinct_sharing]).select(
        "table_name", "n_rows", "n_keys",
        (F.col("_sharing") - F.col("_distinct")).cast("long").alias("n_repeated_rows"))


def run_census_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-checked load of the census tables, stored as Parquet, with a profile.

    Each table is written once to the output folder; the profile is computed
    from those written copies.
    """
    profiles = []
    for name, df in census_tables(spark, data_dir).items():
        stored = write_table(df, output_path(spark, f"census_tables/{name}"))
        profiles.append(table_profile(name, stored))
    return union_all(profiles)


def zone_geocode_check(tables: Tables) -> DataFrame:
    """Geocode parts per zone and whether they agree with its commune and area."""
    z = tables["zonas"]
    geo = F.col("geocodigo")
    valid = geo.rlike(r"^[0-9]{11}$")

    def part(start: int, length: int) -> F.Column:
        return F.when(valid, F.substring(geo, start, length).cast("int"))

    known = bounded_broadcast(tables["comunas"].select("codigo_comuna").distinct()
                              .withColumn("commune_known", F.lit(True)))
    parts = z.select("zonaloc_ref_id", "codigo_comuna", "area",
                     part(1, 5).alias("comuna_geo"), part(6, 2).alias("distrito"),
                     part(8, 1).alias("area_geo"), part(9, 3).alias("zona"))
    return (parts.join(known, "codigo_comuna", "left")
            .select("zonaloc_ref_id", "comuna_geo", "distrito", "area_geo", "zona",
                    (F.col("comuna_geo") == F.col("codigo_comuna")).alias("commune_match"),
                    (F.col("area_geo") == F.col("area")).alias("area_match"),
                    F.coalesce("commune_known", F.lit(False)).alias("commune_known")))


def run_zone_geocode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_geocode_check(census_tables(spark, data_dir, ["zonas", "comunas"]))


# ------------------------------------------------------------ referential integrity

_LINKS = (
    ("personas", "hogares", "hogar_ref_id"),
    ("hogares", "viviendas", "vivienda_ref_id"),
    ("viviendas", "zonas", "zonaloc_ref_id"),
    ("zonas", "comunas", "codigo_comuna"),
)


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child keys (with their row counts) that match no parent row."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return per_key.join(parent.select(key).distinct(), key, "left_anti")


def census_orphan_report(tables: Tables, persons_apart: DataFrame | None = None) -> DataFrame:
    """Per hierarchy link: child rows, orphan rows and distinct orphan keys.

    ``persons_apart``, where :func:`orphan_persons` is already stored, saves matching all
    persons with the households again.
    """
    parts = []
    for child, parent, key in _LINKS:
        link = F.lit(f"{child}.{key}").alias("link")
        n_child = tables[child].agg(F.count(F.lit(1)).alias("n_child_rows")).select(
            link, "n_child_rows")
        if child == "personas" and persons_apart is not None:
            keys = persons_apart.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        else:
            keys = orphan_keys(tables[child], tables[parent], key)
        orphans = keys.agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_orphan_rows"),
            F.count(F.lit(1)).alias("n_orphan_keys")).select(
            link, "n_orphan_rows", "n_orphan_keys")
        parts.append(merge_by_key(["link"], [n_child, orphans]))
    return union_all(parts).select("link", "n_child_rows", "n_orphan_rows", "n_orphan_keys")


def orphan_persons(tables: Tables) -> DataFrame:
    """Person rows whose household key is null or matches no household row.

    The keys without a household are found from counts per key, and only their persons are read
    whole, so persons of a very large household are never moved.
    """
    personas = tables["personas"]
    lost = orphan_keys(personas, tables["hogares"], "hogar_ref_id").select("hogar_ref_id").where("hogar_ref_id IS NOT NULL")
    apart = personas.join(bounded_broadcast(lost, materialize=True), "hogar_ref_id", "left_semi")
    return apart.union(personas.where("hogar_ref_id IS NULL").select(apart.columns))


def run_census_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan report; persons without a household go to ``census_orphan_persons``."""
    tables = census_tables(spark, data_dir)
    apart = write_table(orphan_persons(tables), output_path(spark, "census_orphan_persons"))
    return census_orphan_report(tables, apart)


def census_duplicate_household_report(tables: Tables) -> DataFrame:
    """Household keys stored more than once, whether the copies agree, and their persons."""
    hog = tables["hogares"]
    whole = F.struct(*[F.col(c) for c in hog.columns])
    repeated = (hog.groupBy("hogar_ref_id")
                .agg(F.count(F.lit(1)).alias("n_copies"),
                     F.min(whole).alias("lo"), F.max(whole).alias("hi"))
                .where(F.col("n_copies") >= 2))
    sizes = hierarchy.household_counts(tables["personas"], {}, total="n_personas")
    return (repeated.join(sizes, "hogar_ref_id", "left")
            .select("hogar_ref_id", "n_copies",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical_copies"),
                    F.coalesce("n_personas", F.lit(0)).cast("long").alias("n_personas")))


def run_census_duplicate_household_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_duplicate_household_report(
        census_tables(spark, data_dir, ["hogares", "personas"]))


# ------------------------------------------------------ SQL statements of the results
# DuckDB statements over views named like the tables, stating what the census
# jobs return; the tests compare each job with its statement.

#: Persons with the columns of their household, dwelling, zone and commune.
_JOINED_PERSONS = """
FROM (SELECT * FROM comunas JOIN zonas USING (codigo_comuna) JOIN viviendas USING (zonaloc_ref_id)
      JOIN hogares USING (vivienda_ref_id) JOIN personas USING (hogar_ref_id)) AS person"""


def _counts_sql(column: str, limits: dict[str, tuple[int, int]]) -> str:
    """One count per name of the values between its two limits, both included."""
    return ",".join(f"\n  count(CASE WHEN {column} BETWEEN {low} AND {high} THEN 1 END) AS {name}" for name, (low, high) in limits.items())


_LEAST, _MOST = -(2 ** 31), 2 ** 31 - 1
_AGE_COUNTS_SQL = _counts_sql("p09", {
    "edad_menor_30": (_LEAST, 29), "edad_30_40": (30, 40), "edad_40_50": (40, 50), "edad_50_60": (50, 60),
    "edad_60_70": (60, 70), "edad_70_80": (70, 80), "edad_mayor_80": (81, _MOST)})
_SCHOOLING_COUNTS_SQL = _counts_sql("escolaridad", {
    "esc_0": (0, 0), "esc_1_8": (1, 8), "esc_8_12": (8, 12), "esc_mayor_12": (13, _MOST)})
_SEX_COUNTS_SQL = _counts_sql("p08", {"sexo_m": (1, 1), "sexo_f": (2, 2)})


def _per_zone_sql(counts: str) -> str:
    return (f"SELECT CAST(geocodigo AS DOUBLE) AS geocodigo, nom_comuna,{counts}"
            f"{_JOINED_PERSONS}\nGROUP BY geocodigo, nom_comuna")


ZONE_CONSTRAINT_TABLE_SQL = _per_zone_sql(
    f"{_AGE_COUNTS_SQL},{_SCHOOLING_COUNTS_SQL},{_SEX_COUNTS_SQL}")
ZONE_AGE_BAND_COUNTS_SQL = _per_zone_sql(_AGE_COUNTS_SQL)
ZONE_SCHOOLING_BAND_COUNTS_SQL = _per_zone_sql(_SCHOOLING_COUNTS_SQL)
ZONE_SEX_COUNTS_SQL = _per_zone_sql(_SEX_COUNTS_SQL)

ZONE_CONSTRAINT_TABLE_DISJOINT_SQL = _per_zone_sql(",".join([
    _counts_sql("p09", {"edad_0_29": (_LEAST, 29), "edad_30_39": (30, 39), "edad_40_49": (40, 49), "edad_50_59": (50, 59),
                        "edad_60_69": (60, 69), "edad_70_79": (70, 79), "edad_80_mas": (80, _MOST)}),
    _counts_sql("escolaridad", {"esc_0": (0, 0), "esc_1_8": (1, 8), "esc_9_12": (9, 12), "esc_mayor_12": (13, _MOST)}),
    _SEX_COUNTS_SQL]))

ZONE_CONSTRAINT_TOTALS_CHECK_SQL = f"""
WITH t AS ({_per_zone_sql('''
  count(*) AS n_personas,
  count(p09) AS n_edad_known,
  count(*) FILTER (WHERE p09 IN (40, 50, 60, 70)) AS n_edad_boundary,''' + _AGE_COUNTS_SQL + ''',
  count(escolaridad) AS n_esc_known,
  count(*) FILTER (WHERE escolaridad = 8) AS n_esc_boundary,''' + _SCHOOLING_COUNTS_SQL + ''',
  count(*) FILTER (WHERE p08 IN (1, 2)) AS n_sex_coded''')})
SELECT geocodigo, nom_comuna, n_personas, n_edad_known, n_edad_boundary,
       edad_menor_30 + edad_30_40 + edad_40_50 + edad_50_60 + edad_60_70 + edad_70_80
         + edad_mayor_80 AS age_sum,
       n_esc_known, n_esc_boundary, esc_0 + esc_1_8 + esc_8_12 + esc_mayor_12 AS esc_sum,
       n_sex_coded,
       (age_sum = n_edad_known + n_edad_boundary AND esc_sum = n_esc_known + n_esc_boundary) AS ok
FROM t"""

COMMUNE_CONSTRAINT_TABLE_SQL = (
    "SELECT codigo_comuna, nom_comuna, count(*) AS n_personas,"
    f"{_AGE_COUNTS_SQL},{_SCHOOLING_COUNTS_SQL},{_SEX_COUNTS_SQL}"
    f"{_JOINED_PERSONS}\nGROUP BY codigo_comuna, nom_comuna")

CENSUS_HIERARCHY_JOIN_SQL = (
    "SELECT persona_ref_id, hogar_ref_id, vivienda_ref_id, zonaloc_ref_id, "
    "codigo_comuna, geocodigo, nom_comuna, p08, p09, escolaridad"
    f"{_JOINED_PERSONS}")

CENSUS_CODE_AUDIT_SQL = """
SELECT 'p08' AS variable, p08 AS value, count(*) AS n FROM personas GROUP BY p08
UNION ALL SELECT 'p09', p09, count(*) FROM personas GROUP BY p09
UNION ALL SELECT 'escolaridad', escolaridad, count(*) FROM personas GROUP BY escolaridad"""

ZONE_AGE_QUANTILES_SQL = f"""
SELECT zonaloc_ref_id, count(p09) AS n,
       quantile_cont(p09, 0.25) AS q1, quantile_cont(p09, 0.5) AS median,
       quantile_cont(p09, 0.75) AS q3
{_JOINED_PERSONS}
WHERE p09 IS NOT NULL
GROUP BY zonaloc_ref_id"""


def _histogram_sql(values: str, bins: int) -> str:
    """Equal-width bins centred on the minimum, empty bins kept (DuckDB)."""
    return f"""
WITH vals AS ({values}),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM vals),
w AS (SELECT lo, hi, n, (hi - lo) / {bins - 1} AS width FROM s WHERE n > 0),
binned AS (
  SELECT CAST(least(greatest(ceil((x - lo) / width - 0.5 - 1e-8), 0), {bins - 1}) AS INTEGER) AS bin
  FROM vals, w WHERE w.hi > w.lo),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT g.bin, lo + (g.bin - 0.5) * width AS lower, lo + (g.bin + 0.5) * width AS upper,
       CAST(count(b.bin) AS BIGINT) AS n
FROM grid g CROSS JOIN w LEFT JOIN binned b ON b.bin = g.bin
WHERE w.hi > w.lo
GROUP BY g.bin, lo, width
UNION ALL
SELECT 0, lo - 0.05, lo + 0.05, n FROM w WHERE hi = lo"""


CENSUS_AGE_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT CAST(p09 AS DOUBLE) AS x {_JOINED_PERSONS} WHERE p09 IS NOT NULL", 40)

HOUSEHOLD_SIZE_COUNTS_SQL = """
WITH sizes AS (
  SELECT k.hogar_ref_id, count(p.hogar_ref_id) AS n_personas
  FROM (SELECT DISTINCT hogar_ref_id FROM hogares) k
  LEFT JOIN personas p ON p.hogar_ref_id = k.hogar_ref_id
  GROUP BY k.hogar_ref_id)
SELECT n_personas, count(*) AS n_hogares FROM sizes GROUP BY n_personas"""

ZONE_STRUCTURE_COUNTS_SQL = """
SELECT z.zonaloc_ref_id, z.geocodigo,
  (SELECT count(*) FROM viviendas v WHERE v.zonaloc_ref_id = z.zonaloc_ref_id) AS n_viviendas,
  (SELECT count(*) FROM hogares h JOIN viviendas v ON h.vivienda_ref_id = v.vivienda_ref_id
    WHERE v.zonaloc_ref_id = z.zonaloc_ref_id) AS n_hogares,
  (SELECT count(*) FROM personas p JOIN hogares h ON p.hogar_ref_id = h.hogar_ref_id
    JOIN viviendas v ON h.vivienda_ref_id = v.vivienda_ref_id
    WHERE v.zonaloc_ref_id = z.zonaloc_ref_id) AS n_personas
FROM zonas z"""

CENSUS_TABLES_LOAD_SQL = """
SELECT 'personas' AS table_name, (SELECT count(*) FROM personas) AS n_rows,
  (SELECT count(DISTINCT persona_ref_id) FROM personas) AS n_keys,
  (SELECT count(*) FROM personas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM personas)) AS n_repeated_rows
UNION ALL SELECT 'hogares', (SELECT count(*) FROM hogares), (SELECT count(DISTINCT hogar_ref_id) FROM hogares),
  (SELECT count(*) FROM hogares) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hogares))
UNION ALL SELECT 'viviendas', (SELECT count(*) FROM viviendas), (SELECT count(DISTINCT vivienda_ref_id) FROM viviendas),
  (SELECT count(*) FROM viviendas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM viviendas))
UNION ALL SELECT 'zonas', (SELECT count(*) FROM zonas), (SELECT count(DISTINCT zonaloc_ref_id) FROM zonas),
  (SELECT count(*) FROM zonas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zonas))
UNION ALL SELECT 'comunas', (SELECT count(*) FROM comunas), (SELECT count(DISTINCT codigo_comuna) FROM comunas),
  (SELECT count(*) FROM comunas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM comunas))"""

COMMUNE_NAME_NORMALIZED_SQL = """
SELECT codigo_comuna, nom_comuna,
  regexp_replace(trim(nfc_normalize(nom_comuna), ' \t\n\r'), '\\s+', ' ', 'g') AS nombre,
  lower(regexp_replace(trim(nfc_normalize(nom_comuna), ' \t\n\r'), '\\s+', ' ', 'g')) AS nombre_clave
FROM comunas"""


def _orphan_sql(child: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}.{key}' AS link, (SELECT count(*) FROM {child}) AS n_child_rows,
  (SELECT count(*) FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})) AS n_orphan_rows,
  (SELECT count(DISTINCT c.{key}) FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})) AS n_orphan_keys"""


CENSUS_ORPHAN_REPORT_SQL = "\nUNION ALL".join(_orphan_sql(*link) for link in _LINKS)

CENSUS_DUPLICATE_HOUSEHOLD_REPORT_SQL = """
WITH rep AS (
  SELECT hogar_ref_id, count(*) AS n_copies,
         count(DISTINCT (hogar_ref_id, vivienda_ref_id, nhogar, tipo_hogar)) = 1 AS identical_copies
  FROM hogares GROUP BY hogar_ref_id HAVING count(*) >= 2)
SELECT r.hogar_ref_id, r.n_copies, r.identical_copies,
       (SELECT count(*) FROM personas p WHERE p.hogar_ref_id = r.hogar_ref_id) AS n_personas
FROM rep r"""

ZONE_GEOCODE_CHECK_SQL = """
WITH g AS (
  SELECT z.*, regexp_full_match(geocodigo, '[0-9]{11}') AS ok FROM zonas z)
SELECT zonaloc_ref_id,
  CASE WHEN ok THEN CAST(substr(geocodigo, 1, 5) AS INTEGER) END AS comuna_geo,
  CASE WHEN ok THEN CAST(substr(geocodigo, 6, 2) AS INTEGER) END AS distrito,
  CASE WHEN ok THEN CAST(substr(geocodigo, 8, 1) AS INTEGER) END AS area_geo,
  CASE WHEN ok THEN CAST(substr(geocodigo, 9, 3) AS INTEGER) END AS zona,
  CASE WHEN ok THEN CAST(substr(geocodigo, 1, 5) AS INTEGER) = codigo_comuna END AS commune_match,
  CASE WHEN ok THEN CAST(substr(geocodigo, 8, 1) AS INTEGER) = area END AS area_match,
  codigo_comuna IN (SELECT codigo_comuna FROM comunas) AS commune_known
FROM g"""

COMMUNE_AGE_SEX_PYRAMID_SQL = f"""
SELECT codigo_comuna, CAST(least(floor(p09 / 5) * 5, 85) AS INTEGER) AS edad_desde,
       p08 AS sexo, count(*) AS n_personas
{_JOINED_PERSONS}
WHERE p09 IS NOT NULL AND p08 IN (1, 2)
GROUP BY 1, 2, 3"""
