"""Joins along the census hierarchy, with bounded broadcasts and hot-key splits.

Two rules drive this module:

* A side is broadcast only after its row count has been checked against a
  limit; above the limit Spark's own strategy (usually a sort-merge join) is
  used instead.
* A join key holding a large share of one side (household 1 holds about a
  tenth of all persons) is split off: its rows are joined against a broadcast
  of the matching rows of the other side, while the remaining keys take the
  ordinary shuffle join. Detection only decides the route of a key; every row
  is still joined, so results never depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.session import checkpoint_root

#: Default upper bound, in rows, for a side that may be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                      materialize: bool = False) -> DataFrame:
    """``broadcast(df)`` when its size is checked to be at most ``limit`` rows.

    With ``materialize`` the side is first written to the session's
    checkpoint folder (``DataFrame.checkpoint``), so a derived table (group
    statistics, fences, bandwidths) is computed once for both the size check
    and the join, and its lineage is cut.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def hot_keys(df: DataFrame, key: str, share: float = 0.01,
             sample_rows: int = 200_000, max_keys: int = 100,
             seed: int = 17) -> list:
    """Keys of ``df`` estimated to hold more than ``share`` of its rows.

    The estimate comes from a seeded Bernoulli sample of about ``sample_rows``
    rows, so it costs one count and one pass over the key column, not a
    shuffle of every key. At most ``max_keys`` keys are returned (at most
    ``1/share`` can qualify).
    """
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sample = df.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    expected = max(1.0, share * total * fraction)
    rows = (sample.where(F.col(key).isNotNull())
            .groupBy(key).count()
            .where(F.col("count") > expected)
            .orderBy(F.col("count").desc())
            .limit(max_keys)
            .collect())
    return [r[key] for r in rows]


def skew_aware_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                    hot: Sequence | None = None, share: float = 0.01,
                    broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Equi-join on ``key`` that routes hot keys of ``left`` through a broadcast.

    ``how`` is ``"inner"`` or ``"left"``. ``hot`` lists the keys to split off;
    when omitted they are estimated with :func:`hot_keys`. If the right-hand
    rows of the hot keys exceed ``broadcast_limit``, the plain join is used.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = list(hot) if hot is not None else hot_keys(left, key, share=share)
    if not keys:
        return left.join(right, key, how)
    is_hot = F.coalesce(F.col(key).isin(keys), F.lit(False))
    right_hot = right.where(is_hot)
    if not row_count_at_most(right_hot, broadcast_limit):
        return left.join(right, key, how)
    hot_part = left.where(is_hot).join(F.broadcast(right_hot), key, how)
    cold_part = left.where(~is_hot).join(right.where(~is_hot), key, how)
    return cold_part.unionByName(hot_part)
