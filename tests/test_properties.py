"""Property checks with generated inputs (Hypothesis)."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from padron.operators import describe
from padron.operators.bands import AGE_BANDS, band_conditions, conditional_counts
from padron.operators.quantiles import global_quantiles

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ages = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=110)),
                min_size=1, max_size=60)
values = st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                  min_size=1, max_size=60)


@SETTINGS
@given(ages)
def test_age_bands_sum_to_known_plus_boundaries(spark, xs):
    df = spark.createDataFrame([(1, x) for x in xs], "g int, p09 int")
    row = conditional_counts(df, ["g"], band_conditions(AGE_BANDS)).first()
    known = sum(x is not None for x in xs)
    boundary = sum(x in (40, 50, 60, 70) for x in xs)
    assert sum(row[b.name] for b in AGE_BANDS) == known + boundary


@SETTINGS
@given(values, st.integers(min_value=2, max_value=30))
def test_histogram_counts_sum_to_n(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = describe.histogram(df, "x", bins).collect()
    assert sum(r.n for r in rows) == len(xs)
    assert len(rows) == (1 if min(xs) == max(xs) else bins)


@SETTINGS
@given(values, st.integers(min_value=1, max_value=9))
def test_quantiles_do_not_depend_on_partitioning(spark, xs, parts):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [0.25, 0.5, 0.8]
    a = global_quantiles(df, "x", probs)
    b = global_quantiles(df.repartition(parts), "x", probs)
    assert a == b
    assert a[1][0.5] == pytest.approx(np.quantile(np.array(xs), 0.5), abs=1e-6)
