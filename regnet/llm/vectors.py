"""Embedding vectors as whole numbers, so that products and sums of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024


def whole_vectors(embeddings: DataFrame, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, vec)`` with every component ``c`` as ``floor(1024 * c)``.

    Rows without an id or a vector, and vectors with a null or non-finite component, are left
    out.
    """
    def unusable(c):
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))

    usable = F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() \
        & ~F.exists(vector_column, unusable)
    return embeddings.filter(usable).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(vector_column, lambda c: F.floor(F.lit(float(SCALE)) * c.cast("double"))
                    .cast("long")).alias("vec"))


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row per list; shorter lists end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = max([width or 0, *lengths[:1], lengths.max(initial=0)])
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), dtype=values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
