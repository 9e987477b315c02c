"""Bounded, repeatable samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the evaluation fold, which no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    rows: int, longest: int) -> pd.DataFrame:
    """Up to ``rows`` rows ``(text, label)`` outside the evaluation fold, on the driver.

    Rows are taken in the order of a hash of their key, so the same data gives the
    same sample. Null labels and texts and texts over ``longest`` characters are left
    out, which bounds the sample to ``rows * longest`` characters. ``labels`` may be
    ``docs`` itself when that holds the label.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).where(
        F.col("_label").isNotNull() & ~held_out(F.col("_key")))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    fit = texts.where(F.length("_text") <= longest)
    # Few columns are ordered first; the texts are fetched for the chosen rows only.
    chosen = (known.join(fit.select("_key"), "_key", "left_semi")
              .orderBy(F.xxhash64("_key"), "_key").limit(rows))
    return (fit.join(F.broadcast(chosen), "_key").orderBy("_key")
            .select(F.col("_text").alias("text"), F.col("_label").alias("label")).toPandas())
