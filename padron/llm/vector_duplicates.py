"""Near-duplicate vectors by sign hashing, exact cosines and connected components.

Random hyperplanes give every vector one sign code per table; vectors that share a code
in some table meet in a bucket, where their exact cosines are taken in blocks. A pair that
meets in several tables counts in the first one only, so links can be summed without
listing them: a bucket returns, per vector, its number of links and the smallest vector
that it reaches there. Equal vectors are compared once and counted with their number.
A vector travels to its buckets without its codes; the few that have links there get their earlier
codes worked out again, in whole numbers, so that every task finds the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.components import connected_components
from padron.llm.vectors import matrix, usable
from padron.session import checkpoint_root, share_library

#: Vectors compared with each other in one piece of work, at most about twice as many.
BLOCK = 2048
#: Vectors that a bucket should hold on average.
FILL = 48


def tables_for(cosine: float, bits: int, missed: float = 1e-4) -> int:
    """Tables needed so that a pair at the threshold shares no code with chance ``missed``."""
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log(1 - same))


@lru_cache(maxsize=4)
def _planes(count: int, size: int) -> np.ndarray:
    """Random hyperplanes in whole numbers."""
    return np.rint(np.random.default_rng(5).normal(size=(count, size)) * 1024)


def sign_codes(x: np.ndarray, bits: int, tables: int, chosen: slice = slice(None)) -> np.ndarray:
    """The codes of each row in the chosen tables.

    Components are rounded to whole numbers, so sums are exact in any order and codes equal on every machine.
    """
    planes = _planes(tables * bits, x.shape[1]).reshape(tables, bits, -1)[chosen]
    whole = np.rint(x / np.abs(x).max(1, keepdims=True) * (1 << 24))
    signs = whole @ planes.reshape(-1, x.shape[1]).T > 0
    return signs.reshape(len(x), len(planes), bits) @ (1 << np.arange(bits, dtype=np.int64))


def _coded(vectors: DataFrame, key: str, vector: str, group: str, bits: int, tables: int, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, codes = [], []
            for x in usable(batch.column(vector)):
                if x is None or not x.any():
                    packed.append(None), codes.append(None)
                    continue
                packed.append(x.astype(kind).tobytes())
                codes.append(sign_codes(x[None], bits, tables)[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), batch.column(group).cast(pa.string()),
                 pa.array(packed, pa.binary()), pa.array(codes, pa.list_(pa.int64()))],
                names=["node", "of", "vector", "codes"])

    return vectors.select(key, group, vector).mapInArrow(
        run, "node long, of string, vector binary, codes array<long>")


def _links(cosine: float, bits: int, tables: int, kind: str):
    """Links and smallest reachable vector of each row of a bucket's block, or pair of blocks."""

    def run(rows: pa.Table) -> pa.Table:
        node, copies, block = (rows.column(c).to_numpy() for c in ("node", "copies", "block"))
        table = rows.column("table")[0].as_py()
        whole = matrix(rows.column("vector"), kind).astype(float)
        x = whole
        scale = np.abs(x).max(1, keepdims=True)  # keeps squares of extreme components finite
        x = x / scale
        x /= np.sqrt((x * x).sum(1, keepdims=True))
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        own = np.flatnonzero(block == low)
        other = own if low == high else np.flatnonzero(block == high)
        i, j = np.nonzero(x[own] @ x[other].T >= cosine)
        i, j = own[i], other[j]
        i, j = (k[i != j] for k in (i, j))
        for t in range(0, table, 8):  # pairs that met in an earlier table were counted there
            if not len(i):
                break
            met, at = np.unique(np.concatenate([i, j]), return_inverse=True)
            codes = sign_codes(whole[met], bits, tables, slice(t, min(t + 8, table)))
            new = np.ones(len(i), bool)
            for code in codes.T:
                new &= code[at[:len(i)]] != code[at[len(i):]]
            i, j = i[new], j[new]
        if low != high:
            i, j = np.concatenate([i, j]), np.concatenate([j, i])
        links = np.bincount(i, copies[j], len(node)).astype(np.int64)
        root = node.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, i, root[j])
            if (root == before).all():
                break
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "root": root[linked]})

    return run


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           group: str = "label", cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same ``group`` value whose cosine is at least ``cosine``.

    Returns one row per vector: the key, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest key reachable, its own included) and ``kept`` (whether that is
    its own key). Vectors without a group, null, zero, or with null or non-finite components
    link with nothing, nor do vectors of different dimension. Keys must be unique integers.

    The length of codes follows the size of the largest group, and the number of
    tables the length of codes, so buckets stay small and recall stays the same.
    """
    spark = vectors.sparkSession
    share_library(spark)
    checkpoint_root(spark)
    largest = vectors.where(F.col(group).isNotNull()).groupBy(group).count().agg(F.max("count")).first()[0] or 1
    bits = max(4, min(62, round(math.log2(max(1, largest / FILL)))))
    tables = tables_for(cosine, bits)
    single = vectors.schema[vector].dataType.elementType.typeName() == "float"
    kind = "f4" if single else "f8"
    rows = _coded(vectors, key, vector, group, bits, tables, kind).checkpoint()
    full = rows.where("of IS NOT NULL AND vector IS NOT NULL")
    alike = full.groupBy("of", "vector").agg(F.min("node").alias("first"), F.count("*").alias("copies"),
                                             F.first("codes").alias("codes"))
    distinct = alike.withColumnRenamed("first", "node").checkpoint()
    bucket = ["of", "table", "code", "size"]
    placed = distinct.withColumn("size", F.length("vector")).select(
        "of", "node", "copies", "vector", "size", F.posexplode("codes").alias("table", "code"))
    counts = placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = (placed.join(counts, bucket).withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "met")).withColumn("high", F.greatest("block", "met")))
    found = (placed.select(*bucket, "low", "high", "block", "node", "copies", "vector")
             .groupBy(*bucket, "low", "high")
             .applyInArrow(_links(cosine, bits, tables, kind), "node long, links long, root long")).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(found.where("root < node").select("node", "root"))
    summary = (distinct.select("of", "vector", "copies", F.col("node").alias("first")).join(
        links.withColumnRenamed("node", "first"), "first", "left").join(
        reached.withColumnRenamed("node", "first"), "first", "left"))
    component = F.coalesce("component", "first", "node")
    return (rows.select("node", "of", "vector").join(summary, ["of", "vector"], "left")
            .select(F.col("node").alias(key),
                    F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("node")).alias("kept")))
