"""Embedding vectors as whole numbers, so that sums, distances and products are exact."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vectors: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """floor(scale * x) of every component x, one row per vector.

    Components that a shorter vector lacks are 0. Numbers whose squared distances would
    not fit 64 bits are cut to the largest that do (2**27 for 64 components).
    """
    rows = np.zeros((len(vectors), width))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    limit = math.isqrt((1 << 60) // max(1, width))
    return np.clip(np.floor(rows * scale), -limit, limit).astype(np.int64)
