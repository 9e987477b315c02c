"""Text cleanup for names typed by hand."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (composed accents); null stays null."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def collapse_spaces(c: Column) -> Column:
    """Trim white space at both ends and reduce inner runs to one space."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def clean_name(column: str) -> Column:
    """NFC-normalized, trimmed and single-spaced text of ``column``."""
    return collapse_spaces(nfc(F.col(column)))
