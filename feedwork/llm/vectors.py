"""Reading embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose vector has a direction, as vec_id and embedding, and the
    vectors' length. Vectors that are null, zero, of an unusual length or
    that hold null, NaN or infinity are left out."""
    found = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).filter("vec_id is not null and size(embedding) > 0")
    usual = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 1
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return found.filter((F.size("embedding") == length) & finite & F.exists("embedding", lambda x: x != 0)), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float32).reshape(-1, length)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)
