"""Helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def has_only(vector: str, test) -> Column:
    """True for vectors with entries that are all present and pass `test`; null and empty ones don't."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(test(x), F.lit(False))), F.lit(False))


def finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < float("inf"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays without nulls as one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
