"""Banded and coded counts: many independently filtered counts per group.

A :class:`Band` is a named interval with its own bounds and inclusiveness.
Bands are evaluated independently, so overlapping bands (a value on a shared
boundary) count in each band it satisfies, exactly like a list of filtered
``COUNT(*)`` columns. A null value satisfies no band.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """Values ``v`` of ``column`` with ``lo <(=) v <(=) hi``; a missing bound is open."""

    name: str
    column: str
    lo: float | None = None
    hi: float | None = None
    lo_closed: bool = True
    hi_closed: bool = True

    @classmethod
    def equal(cls, name: str, column: str, value: float) -> "Band":
        return cls(name, column, value, value)

    @classmethod
    def below(cls, name: str, column: str, bound: float) -> "Band":
        return cls(name, column, hi=bound, hi_closed=False)

    @classmethod
    def above(cls, name: str, column: str, bound: float) -> "Band":
        return cls(name, column, lo=bound, lo_closed=False)

    @classmethod
    def at_least(cls, name: str, column: str, bound: float) -> "Band":
        return cls(name, column, lo=bound)

    def condition(self) -> Column:
        c = F.col(self.column)
        cond = c.isNotNull()
        if self.lo is not None:
            cond = cond & ((c >= self.lo) if self.lo_closed else (c > self.lo))
        if self.hi is not None:
            cond = cond & ((c <= self.hi) if self.hi_closed else (c < self.hi))
        return cond


# Census constraint bands. Both ends of a range are included, so ages 40, 50,
# 60 and 70 and schooling 8 fall in two bands each.
AGE_BANDS: tuple[Band, ...] = (
    Band.below("edad_menor_30", "p09", 30),
    Band("edad_30_40", "p09", 30, 40),
    Band("edad_40_50", "p09", 40, 50),
    Band("edad_50_60", "p09", 50, 60),
    Band("edad_60_70", "p09", 60, 70),
    Band("edad_70_80", "p09", 70, 80),
    Band.above("edad_mayor_80", "p09", 80),
)

SCHOOLING_BANDS: tuple[Band, ...] = (
    Band.equal("esc_0", "escolaridad", 0),
    Band("esc_1_8", "escolaridad", 1, 8),
    Band("esc_8_12", "escolaridad", 8, 12),
    Band.above("esc_mayor_12", "escolaridad", 12),
)

SEX_BANDS: tuple[Band, ...] = (
    Band.equal("sexo_m", "p08", 1),
    Band.equal("sexo_f", "p08", 2),
)

CONSTRAINT_BANDS: tuple[Band, ...] = AGE_BANDS + SCHOOLING_BANDS + SEX_BANDS

# Non-overlapping bands for fitting to margins: every known value lands in
# exactly one band of its attribute.
DISJOINT_AGE_BANDS: tuple[Band, ...] = (
    Band.below("edad_0_29", "p09", 30),
    Band("edad_30_39", "p09", 30, 40, hi_closed=False),
    Band("edad_40_49", "p09", 40, 50, hi_closed=False),
    Band("edad_50_59", "p09", 50, 60, hi_closed=False),
    Band("edad_60_69", "p09", 60, 70, hi_closed=False),
    Band("edad_70_79", "p09", 70, 80, hi_closed=False),
    Band.at_least("edad_80_mas", "p09", 80),
)

DISJOINT_SCHOOLING_BANDS: tuple[Band, ...] = (
    Band.equal("esc_0", "escolaridad", 0),
    Band("esc_1_8", "escolaridad", 1, 8),
    Band("esc_9_12", "escolaridad", 8, 12, lo_closed=False),
    Band.above("esc_mayor_12", "escolaridad", 12),
)

DISJOINT_CONSTRAINT_BANDS: tuple[Band, ...] = (
    DISJOINT_AGE_BANDS + DISJOINT_SCHOOLING_BANDS + SEX_BANDS)


def band_conditions(bands: Sequence[Band]) -> dict[str, Column]:
    """Name → boolean condition for each band."""
    return {b.name: b.condition() for b in bands}


def conditional_counts(df: DataFrame, by: Sequence[str],
                       conditions: Mapping[str, Column],
                       total: str | None = None) -> DataFrame:
    """One row per group of ``by`` with a count column per condition.

    Every condition is counted independently inside one aggregation, so Spark
    computes all of them in a single partial + final hash aggregate. A
    condition that is null (unknown) does not count. ``total`` adds a count
    of all rows of the group.
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    if total:
        aggs.insert(0, F.count(F.lit(1)).alias(total))
    return df.groupBy(*by).agg(*aggs)


def sum_counts(df: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Re-aggregate count columns to a coarser grouping; sums stay 64-bit."""
    return df.groupBy(*by).agg(*[F.sum(n).cast("long").alias(n) for n in names])


def weighted_conditional_sums(df: DataFrame, by: Sequence[str],
                              conditions: Mapping[str, Column], weight: str) -> DataFrame:
    """One row per group of ``by`` with, per condition, the summed ``weight``
    of the rows that meet it (0.0 when none does).

    The weighted counterpart of :func:`conditional_counts`: all conditions
    share one partial + final hash aggregate, so a group holding a large
    share of the rows is pre-summed in every task before the shuffle.
    """
    w = F.col(weight).cast("double")
    aggs = [F.sum(F.when(cond, w).otherwise(F.lit(0.0))).alias(name)
            for name, cond in conditions.items()]
    return df.groupBy(*by).agg(*aggs)
