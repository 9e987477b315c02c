"""What census zones say about housing and segregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.operators.bands import DISJOINT_AGE_BANDS, DISJOINT_SCHOOLING_BANDS, SEX_BANDS, band_conditions
from padron.operators.joins import bounded_broadcast
from padron.plans import hierarchy
from padron.sources.tables import census_tables

#: Dwelling type of collective quarters.
COLLECTIVE = 8
#: Households that one task joins to their persons and dwellings, about.
TASK_HOUSEHOLDS = 500_000
ATTRIBUTES = (DISJOINT_AGE_BANDS, DISJOINT_SCHOOLING_BANDS, SEX_BANDS)


def zone_household_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per zone, private households with persons: sizes, female heads and shared dwellings.

    A household counts once however often it is stored. Persons are counted per household, and
    households per dwelling, before they meet their zone. Households are dealt out to as many tasks as
    their number asks for, so a task needs no more memory when the census grows.
    """
    tasks = tables["hogares"].count() // TASK_HOUSEHOLDS + 1
    head = {"female_heads": (F.col("p07") == 1) & (F.col("p08") == 2)}
    persons = hierarchy.household_counts(tables["personas"], head, "persons")
    homes = tables["hogares"].select("hogar_ref_id", "vivienda_ref_id").repartition(tasks, "hogar_ref_id").dropDuplicates(
        ["hogar_ref_id"])
    lived_in = homes.join(persons.repartition(tasks, "hogar_ref_id"), "hogar_ref_id").drop("hogar_ref_id")
    dwellings = lived_in.repartition(tasks, "vivienda_ref_id").groupBy("vivienda_ref_id").agg(
        F.count("*").alias("homes"), F.sum("persons").alias("persons"), F.count_if(F.col("persons") == 1).alias("single"),
        F.count_if(F.col("female_heads") > 0).alias("female"))
    private = (tables["viviendas"].where(~F.col("p01").eqNullSafe(COLLECTIVE)).select("vivienda_ref_id", "zonaloc_ref_id")
               .repartition(tasks, "vivienda_ref_id"))
    zones = bounded_broadcast(tables["zonas"].select("zonaloc_ref_id"))
    return (dwellings.join(private, "vivienda_ref_id").join(zones, "zonaloc_ref_id", "left_semi")
            .groupBy("zonaloc_ref_id").agg(
                F.sum("homes").alias("n_hogares"), F.sum("persons").alias("n_personas"),
                (F.sum("persons") / F.sum("homes")).alias("mean_size"), F.sum("single").alias("n_single"),
                F.sum("female").alias("n_female_head"), F.count("*").alias("n_viviendas"),
                F.count_if(F.col("homes") > 1).alias("n_shared")))


def commune_band_segregation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per commune and band of age, schooling or sex, how unevenly its persons are spread over zones.

    ``dissimilarity`` is the share of the group that would have to move to be spread like the other
    bands of its attribute, ``isolation`` the group's share in the zone of its average member.
    """
    bands = [b for attribute in ATTRIBUTES for b in attribute]
    counts = hierarchy.zone_counts(tables, band_conditions(bands)).join(
        bounded_broadcast(hierarchy.zone_dimension(tables, ["zonaloc_ref_id", "codigo_comuna"])), "zonaloc_ref_id")
    rows = [F.struct(F.lit(b.name).alias("banda"), F.col(b.name).alias("a"),
                     (sum(F.col(o.name) for o in attribute) - F.col(b.name)).alias("b"))
            for attribute in ATTRIBUTES for b in attribute]
    group = ["codigo_comuna", "banda"]
    whole = Window.partitionBy(*group)
    zones = (counts.select("codigo_comuna", F.explode(F.array(*rows)).alias("r")).select("codigo_comuna", "r.*")
             .select("*", F.sum("a").over(whole).alias("A_all"), F.sum("b").over(whole).alias("B_all")))
    share = F.try_divide("a", "A_all")
    both = (F.first("A_all") > 0) & (F.first("B_all") > 0)
    return zones.groupBy(*group).agg(
        F.first("A_all").alias("n"),
        F.when(both, F.sum(F.abs(share - F.try_divide("b", "B_all"))) / 2).alias("dissimilarity"),
        F.when(both, F.sum(share * F.try_divide(F.col("a"), F.col("a") + F.col("b")))).alias("isolation"))


def run_zone_household_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_household_profile(census_tables(spark, data_dir, ["personas", "hogares", "viviendas", "zonas"]))


def run_commune_band_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    return commune_band_segregation(census_tables(spark, data_dir))


# ------------------------------------------------------- the same results in DuckDB SQL

ZONE_HOUSEHOLD_PROFILE_SQL = """
WITH homes AS (
  SELECT zonaloc_ref_id, vivienda_ref_id, hogar_ref_id, count(*) AS size, bool_or(p07 = 1 AND p08 = 2) AS female
  FROM (SELECT DISTINCT hogar_ref_id, vivienda_ref_id FROM hogares) JOIN personas USING (hogar_ref_id)
  JOIN (SELECT * FROM viviendas WHERE p01 IS DISTINCT FROM 8) USING (vivienda_ref_id)
  WHERE zonaloc_ref_id IN (SELECT zonaloc_ref_id FROM zonas) GROUP BY ALL),
shared AS (SELECT zonaloc_ref_id, count(*) AS n_shared FROM (
  SELECT zonaloc_ref_id, vivienda_ref_id FROM homes GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL)
SELECT zonaloc_ref_id, count(*) AS n_hogares, CAST(sum(size) AS BIGINT) AS n_personas, avg(size) AS mean_size,
  count(CASE WHEN size = 1 THEN 1 END) AS n_single, count(CASE WHEN female THEN 1 END) AS n_female_head, count(DISTINCT vivienda_ref_id) AS n_viviendas,
  coalesce(any_value(n_shared), 0) AS n_shared
FROM homes LEFT JOIN shared USING (zonaloc_ref_id) GROUP BY zonaloc_ref_id
"""

COMMUNE_BAND_SEGREGATION_SQL = """
WITH persons AS (
  SELECT codigo_comuna, zonaloc_ref_id, p08, p09, escolaridad
  FROM personas JOIN hogares USING (hogar_ref_id) JOIN viviendas USING (vivienda_ref_id)
  JOIN zonas USING (zonaloc_ref_id) JOIN comunas USING (codigo_comuna)),
bands(kind, banda, low, high) AS (VALUES
  ('age', 'edad_0_29', -1000, 29), ('age', 'edad_30_39', 30, 39), ('age', 'edad_40_49', 40, 49), ('age', 'edad_50_59', 50, 59),
  ('age', 'edad_60_69', 60, 69), ('age', 'edad_70_79', 70, 79), ('age', 'edad_80_mas', 80, 1000), ('school', 'esc_0', 0, 0),
  ('school', 'esc_1_8', 1, 8), ('school', 'esc_9_12', 9, 12), ('school', 'esc_mayor_12', 13, 1000),
  ('sex', 'sexo_m', 1, 1), ('sex', 'sexo_f', 2, 2)),
coded AS (
  SELECT codigo_comuna, zonaloc_ref_id, 'age' AS kind, p09 AS v FROM persons
  UNION ALL SELECT codigo_comuna, zonaloc_ref_id, 'school', escolaridad FROM persons
  UNION ALL SELECT codigo_comuna, zonaloc_ref_id, 'sex', p08 FROM persons),
zones AS (
  SELECT codigo_comuna, zonaloc_ref_id, kind, b.banda, count(CASE WHEN v BETWEEN low AND high THEN 1 END) AS a
  FROM coded JOIN bands b USING (kind) GROUP BY ALL),
others AS (
  SELECT *, sum(a) OVER (PARTITION BY codigo_comuna, zonaloc_ref_id, kind) - a AS b FROM zones),
sums AS (SELECT *, sum(a) OVER g AS ta, sum(b) OVER g AS tb FROM others WINDOW g AS (PARTITION BY codigo_comuna, banda))
SELECT codigo_comuna, banda, CAST(any_value(ta) AS BIGINT) AS n,
  CASE WHEN any_value(ta) > 0 AND any_value(tb) > 0 THEN sum(abs(a / ta - b / tb)) / 2 END AS dissimilarity,
  CASE WHEN any_value(ta) > 0 AND any_value(tb) > 0 THEN sum(CASE WHEN a > 0 THEN a / ta * a / (a + b) ELSE 0 END) END AS isolation
FROM sums GROUP BY codigo_comuna, banda
"""
