import numpy as np
import pytest

from padron.operators import quantiles as Q
from padron.operators import running


def type7(values, p):
    x = np.sort(np.asarray(values, dtype=float))
    h = (len(x) - 1) * p
    lo, hi = int(np.floor(h)), int(np.ceil(h))
    return x[lo] if x[hi] == x[lo] else x[lo] + (h - lo) * (x[hi] - x[lo])


@pytest.fixture(params=["window", "ranges"])
def path(request, monkeypatch):
    """Run each case through the one-window path and through the path by ranges."""
    if request.param == "ranges":
        monkeypatch.setattr(Q, "WINDOW_VALUES", 0)
        monkeypatch.setattr(running, "RANGE_ROWS", 40)
    return request.param


def test_hand_case(spark, path):
    df = spark.createDataFrame([(float(v),) for v in (10, 20, 30, 40, 50)], "x double")
    n, q = Q.global_quantiles(df, "x", [0.8, 0.5, 0.0, 1.0])
    assert n == 5
    assert q[0.8] == pytest.approx(42.0)
    assert q[0.5] == 30.0 and q[0.0] == 10.0 and q[1.0] == 50.0


def test_missing_values_are_ignored(spark, path):
    rows = [(1.0,), (None,), (float("nan"),), (3.0,)]
    df = spark.createDataFrame(rows, "x double")
    n, q = Q.global_quantiles(df, "x", [0.5])
    assert n == 2 and q[0.5] == 2.0


def test_empty_input(spark):
    df = spark.createDataFrame([(None,)], "x double")
    n, q = Q.global_quantiles(df, "x", [0.5])
    assert n == 0 and q[0.5] is None


def test_global_matches_numpy_with_ties_and_many_ranges(spark, monkeypatch, path):
    monkeypatch.setattr(running, "RANGE_ROWS", 50)
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 400, 3000), np.full(500, 123)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(7)
    probs = [0.1, 0.25, 0.5, 0.75, 0.8, 0.9, 0.99]
    n, q = Q.global_quantiles(df, "x", probs)
    assert n == len(vals)
    for p in probs:
        assert q[p] == pytest.approx(type7(vals, p), abs=1e-9)


def test_grouped_matches_numpy(spark, path):
    rng = np.random.default_rng(5)
    rows = []
    groups = {"a": rng.normal(0, 1, 2000), "b": rng.integers(0, 5, 300).astype(float),
              "c": np.array([7.0]), "d": np.array([7.0, 7.0, 7.0])}
    for g, vals in groups.items():
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = [0.25, 0.5, 0.75, 0.8]
    out = {(r["g"], r["p"]): (r["value"], r["n"])
           for r in Q.grouped_quantiles(df, "x", probs, ["g"]).collect()}
    for g, vals in groups.items():
        for p in probs:
            value, n = out[(g, p)]
            assert n == len(vals)
            assert value == pytest.approx(type7(vals, p), abs=1e-9)


def test_weighted_values(spark, path):
    df = spark.createDataFrame([("z", 1.0, 3), ("z", 2.0, 1), ("z", 5.0, 2)],
                               "g string, x double, w long")
    rows = Q.grouped_quantiles(df, "x", [0.5], ["g"], weight="w").collect()
    assert rows[0]["value"] == type7([1, 1, 1, 2, 5, 5], 0.5)
    assert rows[0]["n"] == 6


def test_trim_drops_ties_and_constant(spark, path):
    df = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "x double")
    trimmed, cut = Q.quantile_trim(df, "x", 0.8)
    assert cut == 7.0 and trimmed.count() == 0
    df2 = spark.createDataFrame([(float(v),) for v in (10, 20, 30, 40, 50)], "x double")
    trimmed, cut = Q.quantile_trim(df2, "x", 0.8)
    assert sorted(r.x for r in trimmed.collect()) == [10, 20, 30, 40]


def test_partitioning_does_not_change_result(spark, path):
    rng = np.random.default_rng(11)
    vals = rng.integers(0, 50, 1000).astype(float)
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)], "g int, x double")
    a = sorted(tuple(r) for r in Q.grouped_quantiles(df, "x", [0.3], ["g"]).collect())
    b = sorted(tuple(r) for r in Q.grouped_quantiles(df.repartition(13), "x", [0.3], ["g"]).collect())
    assert a == b
