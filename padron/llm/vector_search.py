"""Exact search for the largest inner products, with bounds from a table of pivots.

Distances from every vector to a few pivots are computed once and travel with it. For a query and a
candidate, the largest difference of their distances to one pivot is a lower bound on their own
distance, and so gives an upper bound on their inner product. Candidates are
evaluated in the order of their bounds, until no bound left can reach the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.vectors import matrix, usable
from padron.session import checkpoint_root, share_library

#: Pivots, picked by a hash of their keys.
PIVOTS = 32
#: Candidates and queries that meet in one piece of work, about.
CANDIDATES = 8192
QUERIES = 4096
#: Candidates evaluated between two looks at the stopping rule.
STEP = 256


def _scaled(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Integer vectors ``floor(scale * x)``; unusable vectors are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = usable(batch.column(vector))
            there = [i for i, x in enumerate(found) if x is not None]
            packed = [np.floor(scale * found[i]).astype(np.int64).tobytes() for i in there]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()).take(pa.array(there, pa.int64())),
                 pa.array(packed, pa.binary())], names=["node", "vector"])

    return vectors.select(key, vector).mapInArrow(run, "node long, vector binary")


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of rows to pivots."""
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _measured(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``apart``, each vector's distances to the pivots in single precision."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apart = _distances(matrix(batch.column("vector"), "i8").astype(float), pivots).astype(np.float32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in apart], pa.binary())],
                                                 names=["node", "vector", "apart"])

    return rows.mapInArrow(run, "node long, vector binary, apart binary")


def _nearest(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            ids, of = candidates.column("node").to_numpy(), queries.column("node").to_numpy()
            whole, asked = (matrix(t.column("vector"), "i8") for t in (candidates, queries))
            # Sums of products below 2**53 are exact in double precision, which is faster.
            exact = max(np.abs(whole).max(), np.abs(asked).max()) ** 2 * whole.shape[1] < 2 ** 53
            kind = np.float64 if exact else np.int64
            x, q = whole.astype(kind), asked.astype(kind)
            table, rows = (matrix(t.column("apart"), "f4").astype(float) for t in (candidates, queries))
            norm, own = (whole.astype(float) ** 2).sum(1), (asked.astype(float) ** 2).sum(1)
            for n, query in enumerate(of):
                apart = np.abs(table - rows[n]).max(1)
                apart = np.maximum(apart - 1e-6 * (apart + rows[n].max()), 0)  # covers single precision
                bound = (norm + own[n] - apart ** 2) / 2
                bound += 1 + 1e-9 * (norm + own[n])  # covers rounding
                order = np.argsort(-bound, kind="stable")
                best, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for a in range(0, len(order), STEP):
                    if len(best) == k and bound[order[a]] < score[-1]:
                        break
                    step = order[a:a + STEP]
                    step = step[ids[step] != query]
                    best = np.concatenate([best, ids[step]])
                    score = np.concatenate([score, (x[step] @ q[n]).astype(np.int64)])
                    first = np.lexsort((best, -score))[:k]
                    best, score = best[first], score[first]
                out["query_id"] += [int(query)] * len(best)
                out["vec_id"] += best.tolist()
                out["score"] += score.tolist()
        return pa.table(out, pa.schema([(c, pa.int64()) for c in out]))

    return run


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each row where ``queries`` holds.

    Components are taken as ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller key, and queries with fewer than
    ``k`` others get all. Null vectors and those with null or non-finite components take no
    part. Vectors must have one dimension and unique integer keys. Queries meet the
    candidates in blocks of bounded size.
    """
    spark = vectors.sparkSession
    share_library(spark)
    checkpoint_root(spark)
    asked = vectors.where(queries).select(F.col(key).cast("long").alias("node"))
    rows = _scaled(vectors, key, vector, scale).checkpoint()
    asked = rows.join(asked, "node", "left_semi")
    sizes = [-(-max(1, df.count()) // n) for df, n in ((asked, QUERIES), (rows, CANDIDATES))]
    chosen = rows.orderBy(F.xxhash64("node")).limit(PIVOTS).toArrow()
    if not len(chosen):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = matrix(chosen.column("vector"), "i8").astype(float)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
        return df.select("node", "vector", "apart", F.pmod(F.xxhash64("node"), F.lit(n)).cast("int").alias(own), every)

    found = (dealt(_measured(asked, pivots), "q", sizes[0], "c", sizes[1]).groupBy("q", "c")
             .cogroup(dealt(_measured(rows, pivots), "c", sizes[1], "q", sizes[0]).groupBy("q", "c"))
             .applyInArrow(_nearest(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
