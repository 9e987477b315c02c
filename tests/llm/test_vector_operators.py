"""Vector operators against brute force on small rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.llm import vector_duplicates, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, node int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    near = base[:30] + rng.normal(size=(30, 16)) * 0.25
    good = [v.astype(np.float32).tolist() for v in [*base, *near, *base[:10]]]
    bad = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [0.0] * 16]
    return [(i, v, None if i % 17 == 16 else i % 2, 1) for i, v in enumerate(good + bad)]


def test_links_equal_brute_force(spark, rows):
    usable = {i: np.array(v, float) for i, v, label, _ in rows if v and label is not None and None not in v
              and np.isfinite(v).all() and any(v)}
    label = {i: g for i, _, g, _ in rows}
    links = {i: [j for j, y in usable.items() if i in usable and i != j and label[i] == label[j]
                 and usable[i] @ y / np.linalg.norm(usable[i]) / np.linalg.norm(y) >= 0.93] for i in label}
    root = {i: i for i in label}
    for _ in label:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in label}
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (len(links[i]), root[i], root[i] == i) for i in label}
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_equals_brute_force(spark, rows):
    usable = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v, *_ in rows
              if v and None not in v and np.isfinite(v).all()}
    found = vector_search.top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    expected = [(q, k + 1, i, int(-s)) for q in usable if q % 5 == 0 for k, (s, i) in enumerate(
        sorted((-(x @ usable[q]), i) for i, x in usable.items() if i != q)[:5])]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(expected)
    assert vector_search.top_inner_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
