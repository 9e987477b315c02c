"""Vectors of Arrow list columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector in double precision; None if null, empty or with a null or non-finite component."""
    out: list[np.ndarray | None] = []
    for value in column:
        x = None if not value.is_valid else value.values.to_numpy(zero_copy_only=False).astype(np.float64)
        out.append(x if x is not None and len(x) and np.isfinite(x).all() else None)
    return out


def matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Rows packed as binary values of equal size."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1)
