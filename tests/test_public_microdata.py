"""Blanking survey records against a small census made up for the test."""

from pyspark.sql import functions as F

from padron.plans import disclosure, hierarchy
from padron.sources import schemas


def _persons(spark, groups):
    """``(household, persons, sex, age, schooling)`` as a table of persons."""
    rows = [(household, sex, age, schooling) for household, n, sex, age, schooling in groups for _ in range(n)]
    return spark.createDataFrame([(i, h, 1, 1, *values) for i, (h, *values) in enumerate(rows)], schemas.PERSONAS)


def _census(spark, groups):
    return {
        "personas": _persons(spark, groups),
        "hogares": spark.createDataFrame([(10, 100, 1, 1), (11, 100, 2, 1), (12, 101, 1, 1), (12, 101, 1, 1)], schemas.HOGARES),
        "viviendas": spark.createDataFrame([(100, 1, 1, 1, 1), (101, 1, 2, 1, 1)], schemas.VIVIENDAS),
        "zonas": spark.createDataFrame([(1, 13101, "13101011001", 1, None)], schemas.ZONAS),
        "comunas": spark.createDataFrame([(13101, "Uno", 131, 13)], schemas.COMUNAS),
    }


GROUPS = [(10, 6, 1, 30, 12), (11, 5, 2, 40, None), (12, 3, 2, 60, 8), (None, 9, 1, 50, 12), (99, 9, 1, 50, 12)]


def test_records_are_blanked_until_enough_persons_agree(spark):
    nan = float("nan")
    cases = {  # sex, age, schooling, household size: what is published
        (1.0, 30.0, 12.0, 6.0): (1, 30, 12.0, 6.0, 0),
        (1.0, 30.0, 12.0, 3.0): (1, 30, 12.0, None, 1),
        (1.0, 30.0, 12.5, 6.0): (1, 30, None, None, 2),
        (1.0, 50.0, 12.0, 9.0): (1, None, None, None, 3),  # persons without a household record do not count
        (2.0, 40.0, nan, 5.0): (2, 40, None, 5.0, 0),
        (2.0, 40.0, 8.0, 5.0): (2, 40, None, None, 2),
        (2.0, 60.0, None, None): (2, None, None, None, 3),  # three persons, though their household is stored twice
        (2.0, None, None, None): (2, None, None, None, 0),
        (3.0, 30.0, 12.0, 6.0): None,
        (None, 30.0, 12.0, 6.0): None,
    }
    rows = [{"folio": i, "id_persona": 1, "version": 1, "estrato": 1310111.0, "sexo": s, "edad": a, "esc": e, "tot_hog": t}
            for i, (s, a, e, t) in enumerate(cases)]
    survey = spark.createDataFrame([tuple(r.get(c) for c in schemas.SURVEY_SCHEMA.names) for r in rows], schemas.SURVEY_SCHEMA)
    got = disclosure.public_microdata(survey, _census(spark, GROUPS)).select("sexo", "edad", "esc", "tot_hog", "n_blanked")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(filter(None, cases.values()), key=str)


def test_only_large_households_are_counted_before_the_join(spark):
    small = [(household, 2, 1, 30, 12) for household in range(100, 300)]
    persons = _persons(spark, [*small, (1, 60, 1, 30, 12), (1, 40, 2, None, None), (None, 3, 1, 30, 12)])
    values = ["p08", "p09", "escolaridad"]
    groups = hierarchy.household_groups(persons, values)
    assert sorted(r.n for r in groups.where("hogar_ref_id = 1").collect()) == [40, 60]
    assert groups.where("hogar_ref_id > 1").count() == 400
    by = ["hogar_ref_id", *values]
    assert (sorted(map(tuple, groups.groupBy(*by).agg(F.sum("n")).collect()), key=str)
            == sorted(map(tuple, persons.groupBy(*by).count().collect()), key=str))


def test_persons_of_ordinary_households_travel_once(spark):
    census = _census(spark, [(household, 1, 1, 30, 12) for household in range(10, 200)])
    plan = disclosure.census_likeness(census)._jdf.queryExecution().optimizedPlan().toString()
    counted = [line for line in plan.splitlines() if "Aggregate [hogar_ref_id" in line and "escolaridad" in line]
    assert len(counted) == 0
