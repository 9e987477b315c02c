"""Survey-side constraint margins on hand-made intake rows."""

import datetime as dt
import math

import pytest

from padron.plans.survey import survey_commune_constraint_margins
from padron.sources.schemas import SURVEY_SCHEMA

DAY = dt.date(2022, 11, 20)
AT = dt.datetime(2022, 11, 21, 9, 0)


def _row(folio, persona, version, estrato, expr, sexo, edad, esc):
    values = {"folio": folio, "id_persona": persona, "version": version,
              "fecha_entrevista": DAY, "recibido_en": AT, "estrato": estrato, "expr": expr,
              "sexo": sexo, "edad": edad, "educ": None, "esc": esc, "e6a": None,
              "ytot": None, "ypc": None, "tot_hog": None, "oficio": None}
    return tuple(values[f.name] for f in SURVEY_SCHEMA.fields)


def test_margins_weigh_latest_versions_with_overlapping_bands(spark):
    # invented intake rows for the test
    rows = [
        _row(1, 1, 1, 13101011.0, 10.0, 1.0, 40.0, 8.0),       # age 40 and schooling 8 count twice
        _row(1, 1, 1, 13101011.0, 10.0, 1.0, 40.0, 8.0),       # exact re-send: counted once
        _row(1, 2, 1, 13101011.0, 10.0, 2.0, 20.0, 3.0),       # superseded by version 2
        _row(1, 2, 2, 13101011.0, 10.0, 2.0, 85.0, float("nan")),
        _row(2, 1, 1, 13101022.0, 5.0, 3.0, float("nan"), None),  # missing age, sex code 3
        _row(3, 1, 1, float("nan"), 7.0, 1.0, 30.0, 0.0),      # no commune: left out
    ]
    df = spark.createDataFrame(rows, SURVEY_SCHEMA)
    out = survey_commune_constraint_margins(df).collect()
    assert len(out) == 1
    r = out[0].asDict()
    assert r["codigo_comuna"] == 13101 and r["n_encuesta"] == 3
    assert r["poblacion_expandida"] == pytest.approx(25.0)
    expected = {"edad_menor_30": 0.0, "edad_30_40": 10.0, "edad_40_50": 10.0, "edad_50_60": 0.0,
                "edad_60_70": 0.0, "edad_70_80": 0.0, "edad_mayor_80": 10.0,
                "esc_0": 0.0, "esc_1_8": 10.0, "esc_8_12": 10.0, "esc_mayor_12": 0.0,
                "sexo_m": 10.0, "sexo_f": 10.0}
    for name, value in expected.items():
        assert math.isclose(r[name], value), name
