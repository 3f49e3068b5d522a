"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector with at least one component and none null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array, width: int, kind=np.float64) -> np.ndarray:
    """The rows of a list column, all of length ``width``, as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)
