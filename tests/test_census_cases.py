"""Hand-sized census cases built in the test."""

import re

import pytest
from pyspark.sql import functions as F

from padron.operators.bands import AGE_BANDS, SCHOOLING_BANDS, SEX_BANDS, band_conditions, conditional_counts
from padron.operators.joins import skew_aware_join
from padron.plans import census, hierarchy, neighbourhoods
from padron.sources import schemas


def _counts(spark, column, values, bands):
    df = spark.createDataFrame([(1, v) for v in values], f"g int, {column} int")
    row = conditional_counts(df, ["g"], band_conditions(bands)).first()
    return [row[b.name] for b in bands]


def test_age_bands_overlap_at_boundaries(spark):
    ages = [29, 30, 40, 50, 60, 70, 80, 81, None]
    assert _counts(spark, "p09", ages, AGE_BANDS) == [1, 2, 2, 2, 2, 2, 1]


def test_schooling_bands_count_special_codes_above_12(spark):
    esc = [0, 1, 8, 12, 13, 27, 99, None]
    assert _counts(spark, "escolaridad", esc, SCHOOLING_BANDS) == [1, 2, 2, 3]


def test_sex_codes_outside_one_and_two_count_nowhere(spark):
    assert _counts(spark, "p08", [1, 2, 2, 0, 3, None], SEX_BANDS) == [1, 2]


def _tables(spark):
    """A tiny census (made up for the test): an orphan person, an empty zone,
    a household stored twice and a zone whose commune is unknown."""
    personas = spark.createDataFrame([
        (1, 10, 1, 1, 1, 35, 8),
        (2, 10, 2, 2, 2, 40, 0),
        (3, 11, 1, 1, 2, 81, 13),
        (4, 12, 1, 1, 1, None, None),   # household stored twice
        (5, 99, 1, 1, 1, 20, 5),        # orphan: no such household
        (6, 13, 1, 1, 2, 50, 12),       # dwelling in a zone of an unknown commune
    ], schemas.PERSONAS)
    hogares = spark.createDataFrame([
        (10, 100, 1, 1), (11, 101, 1, 1), (12, 101, 2, 1), (12, 101, 2, 1), (13, 102, 1, 1),
    ], schemas.HOGARES)
    viviendas = spark.createDataFrame([
        (100, 1, 1, 1, 1), (101, 2, 1, 1, 1), (102, 4, 1, 1, 1),
    ], schemas.VIVIENDAS)
    zonas = spark.createDataFrame([
        (1, 13101, "13101011001", 1, None), (2, 13102, "13102021002", 1, None),
        (3, 13101, "13101011003", 1, None), (4, 13999, "13999011004", 2, None),
    ], schemas.ZONAS)
    comunas = spark.createDataFrame([(13101, "Uno", 131, 13), (13102, "Dos ", 131, 13)],
                                    schemas.COMUNAS)
    return {"personas": personas, "hogares": hogares, "viviendas": viviendas,
            "zonas": zonas, "comunas": comunas}


def test_zone_constraint_table_by_hand(spark):
    rows = {r["geocodigo"]: r.asDict() for r in
            census.zone_constraint_table(_tables(spark)).collect()}
    assert set(rows) == {13101011001.0, 13102021002.0}
    z1, z2 = rows[13101011001.0], rows[13102021002.0]
    assert z1["nom_comuna"] == "Uno"
    assert (z1["edad_30_40"], z1["edad_40_50"], z1["esc_1_8"], z1["esc_8_12"], z1["esc_0"]) == (2, 1, 1, 1, 1)
    assert (z1["sexo_m"], z1["sexo_f"]) == (1, 1)
    # person 4 appears twice through the doubled household; person 3 once
    assert z2["nom_comuna"] == "Dos "
    assert (z2["sexo_m"], z2["sexo_f"], z2["edad_mayor_80"], z2["esc_mayor_12"]) == (2, 1, 1, 1)


def test_enriched_persons_and_tabulation_agree(spark):
    tables = _tables(spark)
    persons = hierarchy.enriched_persons(tables, hot=[12])
    assert sorted(r.persona_ref_id for r in persons.collect()) == [1, 2, 3, 4, 4]
    direct = persons.groupBy("geocodigo").count().collect()
    assert {r["geocodigo"]: r["count"] for r in direct} == {"13101011001": 2, "13102021002": 3}


def test_skew_aware_join_equals_plain_join(spark):
    left = spark.range(2000).select((F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50))
                                    .alias("k"), F.col("id").alias("v"))
    right = spark.range(60).select((F.col("id") % 50).alias("k"), F.col("id").alias("w"))
    plain = sorted(tuple(r) for r in left.join(right, "k").collect())
    for hot in ([7], None):
        split = sorted(tuple(r) for r in skew_aware_join(left, right, "k", hot=hot).collect())
        assert split == plain
    left_outer = sorted(tuple(r) for r in left.join(right, "k", "left").collect())
    assert sorted(tuple(r) for r in skew_aware_join(left, right, "k", "left", hot=[7]).collect()) == left_outer


def test_household_sizes_include_empty_households(spark):
    rows = census.household_size_counts(_tables(spark)).collect()
    assert {r.n_personas: r.n_hogares for r in rows} == {2: 1, 1: 3}


def test_orphan_report_by_hand(spark):
    rows = {r.link: (r.n_child_rows, r.n_orphan_rows, r.n_orphan_keys)
            for r in census.census_orphan_report(_tables(spark)).collect()}
    assert rows["personas.hogar_ref_id"] == (6, 1, 1)
    assert rows["hogares.vivienda_ref_id"] == (5, 0, 0)
    assert rows["zonas.codigo_comuna"] == (4, 1, 1)
    orphans = census.orphan_persons(_tables(spark)).collect()
    assert [r.persona_ref_id for r in orphans] == [5]


def test_duplicate_households_flag_differing_copies(spark):
    tables = _tables(spark)
    hog = tables["hogares"].unionByName(
        spark.createDataFrame([(10, 100, 9, None)], schemas.HOGARES))
    rows = {r.hogar_ref_id: r for r in
            census.census_duplicate_household_report({**tables, "hogares": hog}).collect()}
    assert rows[12].identical_copies and rows[12].n_copies == 2 and rows[12].n_personas == 1
    assert not rows[10].identical_copies and rows[10].n_personas == 2


def test_commune_names_normalise_to_one_key(spark):
    # made-up names: the same name decomposed, padded and upper-cased
    names = ["Peñalolén", "  PEÑALOLÉN ", "peñalolén   "]
    df = spark.createDataFrame([(i, n, 1, 1) for i, n in enumerate(names)], schemas.COMUNAS)
    rows = census.commune_name_normalized(df).collect()
    assert {r.nombre_clave for r in rows} == {"pe\u00f1alol\u00e9n"}
    assert rows[0].nombre == "Pe\u00f1alol\u00e9n"
    assert rows[1].nombre == "PE\u00d1ALOL\u00c9N"


def test_persons_without_a_household_key_are_orphans(spark):
    persons = spark.createDataFrame([(1, 1), (2, None), (3, 9)], "persona_ref_id long, hogar_ref_id long")
    households = spark.createDataFrame([(1,)], "hogar_ref_id long")
    found = census.orphan_persons({"personas": persons, "hogares": households}).collect()
    assert sorted(r.persona_ref_id for r in found) == [2, 3]


def test_household_profile_takes_more_tasks_for_more_households(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "TASK_HOUSEHOLDS", 10)
    homes = [(h, h // 2, 1, 1) for h in range(80)] + [(7, 3, 1, 1), (90, 45, 1, 1)]  # one copy, one without persons
    tables = {
        "personas": spark.createDataFrame([(h, 1 + p, 1 + h % 2) for h in range(80) for p in range(1 + h % 3)],
                                          "hogar_ref_id long, p07 int, p08 int"),
        "hogares": spark.createDataFrame(homes, "hogar_ref_id long, vivienda_ref_id long, nhogar int, tipo_hogar int"),
        "viviendas": spark.createDataFrame([(v, v % 2, 8 if v == 5 else 1) for v in range(46)],
                                           "vivienda_ref_id long, zonaloc_ref_id int, p01 int"),
        "zonas": spark.createDataFrame([(0,), (1,)], "zonaloc_ref_id int")}
    profile = neighbourhoods.zone_household_profile(tables)
    plan = profile._jdf.queryExecution().toString()
    assert {c for c in ("hogar_ref_id", "vivienda_ref_id") if re.search(rf"hashpartitioning\({c}#\d+L, 9\)", plan)} == {
        "hogar_ref_id", "vivienda_ref_id"}
    for zone, *found in profile.collect():
        sizes = {h: 1 + h % 3 for h in range(80) if h // 2 % 2 == zone and h // 2 != 5}
        n = len(sizes)
        assert found == [n, sum(sizes.values()), pytest.approx(sum(sizes.values()) / n), list(sizes.values()).count(1), n // 2, n // 2, n // 2]


def test_age_histogram_tabulates_the_persons_once(spark):
    tables = _tables(spark)
    more = spark.createDataFrame([
        (7, 12, 2, 2, 2, 41, 8),       # household stored twice
        (8, None, 1, 1, 2, 90, 8),     # no household given
        (9, 11, 2, 2, 1, 41, None),
    ], schemas.PERSONAS)
    tables["personas"] = tables["personas"].union(more)
    found = census.census_age_histogram(tables, bins=47)
    assert {int(r.lower + 0.5): r.n for r in found.collect() if r.n} == {35: 1, 40: 1, 41: 3, 81: 1}
    assert found.count() == 47
    # Once the range is known, the bins come from the persons per age, not from the joins again.
    assert "hogar_ref_id" not in found._jdf.queryExecution().optimizedPlan().toString()
    tables["personas"] = more.where("hogar_ref_id IS NULL")
    assert census.census_age_histogram(tables).count() == 0


def test_ages_per_zone_count_copies_and_skip_missing_links(spark):
    found = hierarchy.zone_value_counts(_tables(spark), "escolaridad")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1), (1, 8, 1), (2, 13, 1)]
