"""Tabulating persons up the census hierarchy.

Persons join their household on ``hogar_ref_id``, the household its dwelling
on ``vivienda_ref_id``, the dwelling its zone on ``zonaloc_ref_id`` and the
zone its commune on ``codigo_comuna``. All four joins are inner: a person
lacking any link is dropped, and a parent key stored k times repeats the
person k times.

Counts are additive, so the tabulation never joins individual persons.
Persons are first counted per household key (a partial aggregate, so
household 1, which holds about a tenth of all persons, collapses to one row
per task), the household counts then follow the much smaller household →
dwelling → zone links, and only the per-zone sums meet the zone and commune
tables. Copies of a parent key multiply the counts exactly as the row-level
inner join would. Counts by single values, such as each age, start from
:func:`household_groups` instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.bands import conditional_counts, sum_counts
from padron.operators.joins import bounded_broadcast, hot_keys, skew_aware_join


def household_counts(personas: DataFrame, conditions: Mapping[str, Column],
                     total: str | None = None) -> DataFrame:
    """Per household key, the number of persons meeting each condition."""
    return conditional_counts(personas, ["hogar_ref_id"], conditions, total)


def household_groups(personas: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Persons per household and values of ``columns``; the ``n`` of equal rows must still be summed.

    Only households with a large share of all persons are counted here, so that none of them
    weighs on one task. In the others few persons share all values, so counting them before
    a join would shuffle each person once more and hardly save a row.
    """
    by = ["hogar_ref_id", *columns]
    large = hot_keys(personas, "hogar_ref_id")
    is_large = F.coalesce(F.col("hogar_ref_id").isin(large), F.lit(False))
    single = personas.where(~is_large).select(*by, F.lit(1).cast("long").alias("n"))
    return single.unionByName(personas.where(is_large).groupBy(*by).agg(F.count("*").alias("n")))


def zone_counts(tables: Mapping[str, DataFrame], conditions: Mapping[str, Column],
                total: str | None = None) -> DataFrame:
    """Per ``zonaloc_ref_id``, counts of persons that reach the zone's dwellings.

    Persons whose household or dwelling is missing are dropped here; zones
    and communes are applied by :func:`attach_zone_names`.
    """
    names = ([total] if total else []) + list(conditions)
    per_household = household_counts(tables["personas"], conditions, total)
    households = tables["hogares"].select("hogar_ref_id", "vivienda_ref_id")
    dwellings = tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id")
    per_dwelling = (households.join(per_household, "hogar_ref_id")
                    .drop("hogar_ref_id"))
    per_zone_rows = per_dwelling.join(dwellings, "vivienda_ref_id")
    return sum_counts(per_zone_rows, ["zonaloc_ref_id"], names)


def zone_dimension(tables: Mapping[str, DataFrame],
                   columns: Sequence[str] = ("zonaloc_ref_id", "codigo_comuna",
                                             "geocodigo", "nom_comuna")) -> DataFrame:
    """Zones joined (inner) to their commune: one row per zone × commune copy."""
    zonas = tables["zonas"].select("zonaloc_ref_id", "codigo_comuna", "geocodigo")
    comunas = tables["comunas"].select("codigo_comuna", "nom_comuna")
    return zonas.join(bounded_broadcast(comunas), "codigo_comuna").select(*columns)


def attach_zone_names(per_zone: DataFrame, tables: Mapping[str, DataFrame],
                      names: Sequence[str],
                      by: Sequence[str] = ("geocodigo", "nom_comuna")) -> DataFrame:
    """Join per-zone counts to zones and communes and re-sum them by ``by``.

    The zone side is at most one row per zone, so both inputs of this join are
    small whatever the number of persons.
    """
    joined = per_zone.join(zone_dimension(tables), "zonaloc_ref_id")
    return sum_counts(joined, list(by), names)


def geocode_as_double(df: DataFrame) -> DataFrame:
    """Replace the text geocode by its numeric value, keeping column order."""
    return df.withColumn("geocodigo", F.col("geocodigo").cast("double"))


def per_zone_table(tables: Mapping[str, DataFrame], conditions: Mapping[str, Column],
                   total: str | None = None) -> DataFrame:
    """One row per (geocode, commune name) with the given person counts.

    Grouping uses the geocode text; it is read as a double afterwards.
    """
    names = ([total] if total else []) + list(conditions)
    per_zone = zone_counts(tables, conditions, total)
    return geocode_as_double(attach_zone_names(per_zone, tables, names))


def household_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each household row with its dwelling, zone and commune attributes."""
    households = tables["hogares"].select("hogar_ref_id", "vivienda_ref_id")
    dwellings = tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id")
    zones = bounded_broadcast(zone_dimension(tables))
    return (households.join(dwellings, "vivienda_ref_id")
            .join(zones, "zonaloc_ref_id"))


def enriched_persons(tables: Mapping[str, DataFrame],
                     hot: Sequence | None = None) -> DataFrame:
    """One row per joined (person, parent copies) with zone and commune attached.

    This is the only tabulation that needs person rows, so the person →
    household join routes the hot household keys through a broadcast of
    their few household rows (see :func:`skew_aware_join`).
    """
    persons = tables["personas"].select("persona_ref_id", "hogar_ref_id",
                                        "p08", "p09", "escolaridad")
    joined = skew_aware_join(persons, household_links(tables), "hogar_ref_id", hot=hot)
    return joined.select("persona_ref_id", "hogar_ref_id", "vivienda_ref_id",
                         "zonaloc_ref_id", "codigo_comuna", "geocodigo", "nom_comuna",
                         "p08", "p09", "escolaridad")


def zone_value_counts(tables: Mapping[str, DataFrame], value: str) -> DataFrame:
    """``(zonaloc_ref_id, value, c)``: joined persons per zone and value.

    Households find their zone first, as they are fewer than the persons. Zones without a
    commune are dropped, as in the full inner join.
    """
    persons = household_groups(tables["personas"], [value]).where(F.col(value).isNotNull())
    households = tables["hogares"].select("hogar_ref_id", "vivienda_ref_id")
    dwellings = tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id")
    places = households.join(dwellings, "vivienda_ref_id").select("hogar_ref_id", "zonaloc_ref_id")
    per_zone = (persons.join(places, "hogar_ref_id")
                .groupBy("zonaloc_ref_id", value).agg(F.sum("n").cast("long").alias("c")))
    zones = zone_dimension(tables, ["zonaloc_ref_id"])
    return per_zone.join(bounded_broadcast(zones), "zonaloc_ref_id")
