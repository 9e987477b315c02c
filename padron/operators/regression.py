"""Ordinary least squares from distributed moments.

A fit needs only the count, the means and the sample covariances of the
terms and the response. Spark computes them in one aggregation (partial
aggregates merge across tasks, and the covariance updates are numerically
stable), so only a (p+1) × (p+1) matrix per group leaves the executors. The
system is solved in term order on the correlation-scaled matrix: a term whose
remaining variance, after the earlier terms, is below ``tol`` of its own is
aliased (reported as null), and the model's rank counts the others. The
residual sum of squares is then taken from a second pass over the rows, which
avoids the cancellation of the moment formula.

``fit_ols_by_qr`` fits the same model from orthogonal factors, to hold this one against.

Global fits gather the moments on the driver; grouped fits solve each
group's moments inside a task with :meth:`DataFrame.mapInPandas`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.functions.distributions import f_upper_p, t_two_sided_p
from padron.operators.joins import bounded_broadcast
from padron.session import share_library

INTERCEPT = "(Intercept)"
#: Share of a term's variance that earlier terms leave unexplained; below it, only rounding is left.
ALIAS_TOLERANCE = 1e-11
#: The same for orthogonal factors, as a share of the term's length.
QR_TOLERANCE = 1e-9
#: Tasks that merge a group's triangles of all others.
MERGERS = 64


@dataclass(frozen=True)
class Term:
    """A named model column computed by ``expr``."""

    name: str
    expr: Column


def _moment_aggs(response: Column, terms: Sequence[Term]) -> list[Column]:
    cols = [t.expr for t in terms] + [response]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    # Covariances merged from parts of the data may miss 0 by rounding for a constant column.
    constant = [F.min(c) == F.max(c) for c in cols]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            covariance = F.covar_samp(cols[i], cols[j])
            aggs.append(F.when(covariance.isNotNull() & (constant[i] | constant[j]), 0.0)
                        .otherwise(covariance).alias(f"_c{i}_{j}"))
    return aggs


def _unpack(row, k: int) -> tuple[int, np.ndarray, np.ndarray | None]:
    n = int(row["_n"])
    means = np.array([row[f"_m{i}"] for i in range(k)], dtype=float)
    if n < 2:
        return n, means, None
    cov = np.empty((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"_c{i}_{j}"]
    return n, means, cov


@dataclass
class Solution:
    """Coefficients of one fit; ``factors`` give Var(b) = sigma² · factor."""

    n: int
    rank: int
    estimates: list[float | None]
    factors: list[float | None]
    tss: float | None
    aliased: list[bool] = field(default_factory=list)


def solve_moments(n: int, means: np.ndarray, cov: np.ndarray | None,
                  tol: float = ALIAS_TOLERANCE) -> Solution:
    """Least squares with intercept from means and sample covariances.

    ``means`` and ``cov`` list the p terms first and the response last.
    """
    p = len(means) - 1
    if n == 0:
        return Solution(0, 0, [None] * (p + 1), [None] * (p + 1), None, [False] * p)
    if cov is None:
        return Solution(n, 1, [float(means[p])] + [None] * p, [1.0 / n] + [None] * p,
                        0.0, [True] * p)
    S, s, vy = cov[:p, :p], cov[:p, p], cov[p, p]
    scale = np.sqrt(np.where(np.diag(S) > 0, np.diag(S), 1.0))
    R = S / np.outer(scale, scale)
    accepted: list[int] = []
    for j in range(p):
        if not S[j, j] > 0:
            continue
        resid = 1.0
        if accepted:
            A = accepted
            resid = R[j, j] - R[j, A] @ np.linalg.solve(R[np.ix_(A, A)], R[A, j])
        if resid > tol:
            accepted.append(j)
    est: list[float | None] = [None] * (p + 1)
    fac: list[float | None] = [None] * (p + 1)
    A = accepted
    xbar = means[A]
    if A:
        inv = np.linalg.inv(R[np.ix_(A, A)]) / np.outer(scale[A], scale[A])
        b = inv @ s[A]
        for idx, j in enumerate(A):
            est[j + 1] = float(b[idx])
            fac[j + 1] = float(inv[idx, idx] / (n - 1))
        est[0] = float(means[p] - xbar @ b)
        fac[0] = float(1.0 / n + xbar @ inv @ xbar / (n - 1))
    else:
        est[0] = float(means[p])
        fac[0] = 1.0 / n
    return Solution(n, 1 + len(A), est, fac, float(vy * (n - 1)),
                    [j not in A for j in range(p)])


def fitted_expr(terms: Sequence[Term], estimates: Sequence[float | None]) -> Column:
    """``b0 + Σ bj · term_j`` over the non-aliased terms, as literals."""
    expr = F.lit(float(estimates[0]) if estimates[0] is not None else None).cast("double")
    for t, b in zip(terms, estimates[1:]):
        if b is not None:
            expr = expr + F.lit(float(b)) * t.expr
    return expr


@dataclass
class OlsFit:
    """A fitted model: its terms, the solution and the residual sum of squares."""

    terms: list[Term]
    response: Column
    solution: Solution
    rss: float | None

    @property
    def term_names(self) -> list[str]:
        return [INTERCEPT] + [t.name for t in self.terms]

    @property
    def df_residual(self) -> int:
        return self.solution.n - self.solution.rank

    @property
    def sigma2(self) -> float | None:
        if self.rss is None or self.df_residual <= 0:
            return None
        return self.rss / self.df_residual

    def fitted(self) -> Column:
        return fitted_expr(self.terms, self.solution.estimates)

    def coefficient_rows(self) -> list[tuple]:
        s2 = self.sigma2
        rows = []
        for name, b, f in zip(self.term_names, self.solution.estimates, self.solution.factors):
            se = math.sqrt(s2 * f) if (b is not None and s2 is not None and f is not None) else None
            t = b / se if (se is not None and se > 0) else None
            rows.append((name, b, se, t, float(self.df_residual)))
        return rows


def fit_ols(df: DataFrame, response: Column, terms: Sequence[Term],
            tol: float = ALIAS_TOLERANCE) -> OlsFit:
    """Fit ``response ~ 1 + terms`` over all rows of ``df`` (two aggregations)."""
    terms = list(terms)
    row = df.agg(*_moment_aggs(response, terms)).first()
    n, means, cov = _unpack(row, len(terms) + 1)
    sol = solve_moments(n, means, cov, tol)
    rss = None
    if n > 0:
        resid = response - fitted_expr(terms, sol.estimates)
        rss = float(df.agg(F.sum(resid * resid).alias("rss")).first()["rss"] or 0.0)
    return OlsFit(terms, response, sol, rss)


def triangle(rows: np.ndarray) -> np.ndarray:
    """The square factor R of ``rows``: R'R equals their products, and is not less exact than they are."""
    k = rows.shape[1]
    return np.linalg.qr(np.vstack([rows, np.zeros((max(0, k - len(rows)), k))]), mode="r")


def column_triangles(df: DataFrame, columns: Sequence[Column], by: Column | None = None) -> DataFrame:
    """``(group, n, r)``: rows and triangle of ``columns`` per value of ``by``, or of all rows.

    Every task keeps one triangle per group, whatever the number of rows, and triangles are merged by
    factoring them again, first in up to ``MERGERS`` tasks per group. Rows must not hold nulls; ``by``
    is a whole number or null.
    """
    share_library(df.sparkSession)
    k = len(columns)
    names = [f"x{i}" for i in range(k)]
    kept = pa.schema([("group", pa.int64()), ("part", pa.int32()), ("n", pa.int64()), ("r", pa.list_(pa.float64()))])

    def table(rows: list[tuple]) -> pa.Table:
        return pa.Table.from_pylist([dict(zip(kept.names, (*row[:3], row[3].ravel().tolist()))) for row in rows], schema=kept)

    def factor(batches):
        held: dict = {}
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names])
            groups = batch.column("group").dictionary_encode()
            at = groups.indices.fill_null(-1).to_numpy()
            for i in np.unique(at):
                key, own = None if i < 0 else groups.dictionary[int(i)].as_py(), x[at == i]
                n, r = held.get(key, (0, np.zeros((k, k))))
                held[key] = n + len(own), triangle(np.vstack([r, own]))
        part = TaskContext.get().partitionId() % MERGERS
        yield from table([(key, part, n, r) for key, (n, r) in held.items()]).to_batches()

    def merge(parts: pa.Table) -> pa.Table:
        r = triangle(np.array(parts.column("r").to_pylist()).reshape(-1, k))
        return table([(parts.column("group")[0].as_py(), 0, sum(parts.column("n").to_pylist()), r)])

    schema = "group long, part int, n long, r array<double>"
    rows = df.select((F.lit(0) if by is None else by).cast("long").alias("group"),
                     *(c.cast("double").alias(name) for c, name in zip(columns, names)))
    return (rows.mapInArrow(factor, schema).groupBy("group", "part").applyInArrow(merge, schema)
            .groupBy("group").applyInArrow(merge, schema).drop("part"))


def solve_triangle(n: int, r: np.ndarray, tol: float = QR_TOLERANCE) -> tuple[Solution, float | None]:
    """Least squares and its residual sum of squares from the triangle of intercept, terms and response."""
    k = len(r)
    used: list[int] = []
    for j in range(k - 1 if n else 0):  # what earlier terms leave of a term stands last in its own triangle
        left = abs(triangle(r[:, [*used, j]])[-1, -1])
        if left > tol * np.linalg.norm(r[:, j]):
            used.append(j)
    q = len(used)
    final = triangle(r[:, [*used, k - 1]])
    inverse = np.linalg.inv(final[:q, :q])
    estimates, factors = [None] * (k - 1), [None] * (k - 1)
    for j, b, f in zip(used, inverse @ final[:q, q], (inverse ** 2).sum(1)):
        estimates[j], factors[j] = float(b), float(f)
    total = float(triangle(r[:, [0, k - 1]])[1, 1] ** 2)
    return (Solution(n, q, estimates, factors, total, [j not in used for j in range(1, k - 1)]),
            float(final[q, q] ** 2) if n else None)


def fit_ols_by_qr(df: DataFrame, response: Column, terms: Sequence[Term], tol: float = QR_TOLERANCE) -> OlsFit:
    """Fit ``response ~ 1 + terms`` by orthogonal factors, in one pass over the rows.

    No sums of products are formed, which would square the condition of the columns.
    """
    terms = list(terms)
    columns = [F.lit(1.0), *(t.expr for t in terms), response]
    found = column_triangles(df, columns).first()
    n, r = (found.n, np.array(found.r).reshape(len(columns), -1)) if found else (0, np.zeros((len(columns),) * 2))
    return OlsFit(terms, response, *solve_triangle(n, r, tol))


COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("_df", T.DoubleType()),
])


def coefficient_table(spark, fit: OlsFit) -> DataFrame:
    """``(term, estimate, std_error, t_value, p_value)``, aliased terms all null."""
    df = spark.createDataFrame(fit.coefficient_rows(), COEFFICIENT_SCHEMA)
    return df.select("term", "estimate", "std_error", "t_value",
                     t_two_sided_p(F.col("t_value"), F.col("_df")).alias("p_value"))


def fit_statistics(spark, fit: OlsFit) -> DataFrame:
    """``(n, df_model, df_residual, sigma, r2, adj_r2, f_value, f_p_value)``."""
    sol = fit.solution
    df_model = sol.rank - 1
    df_res = fit.df_residual
    s2 = fit.sigma2
    sigma = math.sqrt(s2) if s2 is not None else None
    r2 = adj = fval = None
    if fit.rss is not None and sol.tss and sol.tss > 0:
        r2 = 1.0 - fit.rss / sol.tss
        if df_res > 0:
            adj = 1.0 - (1.0 - r2) * (sol.n - 1) / df_res
        if df_model > 0 and s2:
            fval = ((sol.tss - fit.rss) / df_model) / s2
    schema = ("n long, df_model int, df_residual long, sigma double, r2 double, "
              "adj_r2 double, f_value double")
    df = spark.createDataFrame([(sol.n, df_model, df_res, sigma, r2, adj, fval)], schema)
    return df.withColumn("f_p_value", f_upper_p(F.col("f_value"), F.col("df_model"),
                                                F.col("df_residual")))


# ----------------------------------------------------------------- grouped fits

def fit_ols_by_group(df: DataFrame, response: Column, terms: Sequence[Term],
                     by: Sequence[str], tol: float = ALIAS_TOLERANCE) -> DataFrame:
    """One fit per group: ``(by..., term, n, estimate, std_error, t_value, p_value)``.

    Moments come from one grouped aggregation; each group's system is solved
    in a task (``mapInPandas`` over the per-group moment rows); the residual
    pass joins each row to its group's coefficients (broadcast when the number
    of groups is checked to be small).
    """
    terms, by = list(terms), list(by)
    k = len(terms) + 1
    p = len(terms)
    moments = df.groupBy(*by).agg(*_moment_aggs(response, terms))
    key_fields = [moments.schema[c] for c in by]
    coef_fields = ([T.StructField("_n", T.LongType()), T.StructField("_rank", T.IntegerType()),
                    T.StructField("_tss", T.DoubleType())]
                   + [T.StructField(f"_b{i}", T.DoubleType()) for i in range(p + 1)]
                   + [T.StructField(f"_f{i}", T.DoubleType()) for i in range(p + 1)])
    schema = T.StructType(key_fields + coef_fields)

    def solve_batches(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                r = {c: (None if pd.isna(row[c]) else row[c]) for c in pdf.columns}
                n, means, cov = _unpack(r, k)
                if cov is not None and not np.all(np.isfinite(cov)):
                    cov = None
                sol = solve_moments(n, means, cov, tol)
                rec = {c: r[c] for c in by}
                rec.update({"_n": sol.n, "_rank": sol.rank, "_tss": sol.tss})
                rec.update({f"_b{i}": sol.estimates[i] for i in range(p + 1)})
                rec.update({f"_f{i}": sol.factors[i] for i in range(p + 1)})
                out.append(rec)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    share_library(df.sparkSession)
    coefs = moments.mapInPandas(solve_batches, schema)
    fitted = F.col("_b0")
    for i, t in enumerate(terms, start=1):
        fitted = fitted + F.coalesce(F.col(f"_b{i}"), F.lit(0.0)) * t.expr
    resid = response - fitted
    coefs = bounded_broadcast(coefs, materialize=True)
    rss = (df.join(coefs, by)
           .groupBy(*by).agg(F.sum(resid * resid).alias("_rss")))
    full = coefs.join(rss, by, "left")
    df_res = F.col("_n") - F.col("_rank")
    sigma2 = F.when(df_res > 0, F.col("_rss") / df_res)
    names = [INTERCEPT] + [t.name for t in terms]
    rows = F.array(*[F.struct(F.lit(name).alias("term"), F.col(f"_b{i}").alias("estimate"),
                              F.col(f"_f{i}").alias("_f")) for i, name in enumerate(names)])
    long = full.select(*by, "_n", df_res.alias("_df"), sigma2.alias("_s2"),
                       F.explode(rows).alias("_t")).select(*by, "_n", "_df", "_s2", "_t.*")
    se = F.when(F.col("estimate").isNotNull(), F.sqrt(F.col("_s2") * F.col("_f")))
    tval = F.when(se > 0, F.col("estimate") / se)
    return (long.withColumn("std_error", se).withColumn("t_value", tval)
            .select(*by, "term", F.col("_n").cast("long").alias("n"), "estimate", "std_error",
                    "t_value", t_two_sided_p(F.col("t_value"), F.col("_df")).alias("p_value")))
