"""Whitening of embeddings from exact sums of products of bit planes.

A block of vectors is turned into bit planes: for every dimension and every binary digit, one bit a
row, packed into 64-bit words. The number of rows in which two planes both have a one is the bit
count of their AND. Weighted by the two digits' values, these counts add up to the sum of products
of two dimensions, exactly. Only these sums leave a task. The covariance is centred in whole numbers
before it is decomposed, so no digit is lost to cancellation.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnet.llm.staging import staged
from regnet.llm.vectors import as_matrix, whole_vectors

BLOCK_ROWS = 1 << 16
# Below this part of the total variance, a component's variance can't be told from rounding.
NO_VARIANCE = 1e-13


def bit_planes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit planes of the columns of a matrix of whole numbers from 0, as rows of 64-bit words, with
    each plane's column and digit value."""
    n_bits = [int(top).bit_length() for top in columns.max(axis=0)]
    planes, column, value = [], [], []
    padding = -len(columns) % 64
    for j, bits in enumerate(n_bits):
        for bit in range(bits):
            ones = ((columns[:, j] >> bit) & 1).astype(np.uint8)
            planes.append(np.packbits(np.pad(ones, (0, padding))).view(np.uint64))
            column.append(j)
            value.append(1 << bit)
    return np.array(planes), np.array(column), np.array(value, dtype=object)


def product_sums(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    lowest = rows.min(axis=0)
    shifted = rows - lowest
    width = rows.shape[1]
    planes, column, value = bit_planes(shifted)
    raised = np.zeros((width, width), dtype=object)
    for at in range(len(planes)):
        both = np.bitwise_count(planes[at] & planes[at:]).sum(axis=1, dtype=np.int64)
        weighted = both * value[at:] * value[at]
        starts = np.flatnonzero(np.r_[True, column[at + 1:] != column[at:-1]])
        sums = np.add.reduceat(weighted, starts)
        # pairs of two different planes of one column count twice
        sums[0] += weighted[1:starts[1] if len(starts) > 1 else None].sum()
        raised[column[at], column[at:][starts]] += sums
    upper = np.triu(raised)
    raised = upper + np.triu(raised, 1).T
    # undo the shift: x = shifted + lowest
    low, total = lowest.astype(object), shifted.sum(axis=0).astype(object)
    return raised + np.outer(low, total) + np.outer(total, low) + len(rows) * np.outer(low, low)


def summed_products(vectors: DataFrame) -> DataFrame:
    """``(i, j, total)``: sums over all rows of component ``i`` times component ``j >= i``. Component 0
    is always one, so the sums with it are the plain sums, and ``(0, 0)`` is the number of rows."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, block, held = np.zeros((1, 1), dtype=object), [], 0

        def add(sums):
            width = max(len(sums), *(1 + rows.shape[1] for rows in block))
            rows = np.zeros((held, width), dtype=np.int64)
            rows[:, 0] = 1
            first = 0
            for part in block:
                rows[first:first + len(part), 1:1 + part.shape[1]] = part
                first += len(part)
            grown = product_sums(rows)
            grown[:len(sums), :len(sums)] += sums
            return grown

        for batch in batches:
            block.append(as_matrix(batch["vec"]))
            held += batch.num_rows
            if held >= BLOCK_ROWS:
                sums, block, held = add(sums), [], 0
        if held:
            sums = add(sums)
        i, j = np.triu_indices(len(sums))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(int(v)) for v in sums[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    return (vectors.select("vec").mapInArrow(scatter, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")))


def centred_covariance(sums: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums by dimension, and the covariance with divisor ``n``."""
    found = sums.collect()
    width = 1 + max((r["j"] for r in found), default=0)
    total = np.zeros((width, width), dtype=object)
    for r in found:
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["total"])
    n, s = total[0, 0], total[0, 1:]
    centred = n * total[1:, 1:] - np.outer(s, s)
    return n, s, (centred / (n * n or 1)).astype(float)


def whiten(embeddings: DataFrame, n_components: int = 8, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for every vector and
    each of the ``n_components`` directions of greatest variance, numbered from 1.

    Components ``c`` count as whole numbers ``x = floor(1024 * c)``; a constant added to all of them
    changes nothing here. ``n`` is the number of vectors, ``deviation`` the sum over dimensions of
    ``(n * x - sum of x) ** 2`` (null where it exceeds 64 bits), ``whitened`` the centred vector's
    coordinate in units of standard deviation, ``explained`` the component's part of all variance.
    ``identity_error`` is the largest difference between the covariance of the whitened coordinates,
    taken over all rows, and the identity.

    Rows without an id or a vector, and vectors with a null or non-finite component, are left out.
    Repeated rows count and appear as often as they stand in the table. Shorter vectors end in
    zeros. A component without variance has null coordinates. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, id_column, vector_column)
    n, sums, covariance = centred_covariance(summed_products(vectors))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not len(sums):
        return spark.createDataFrame([], schema)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:n_components], axes[:, ::-1][:, :n_components]
    all_variance = float(np.trace(covariance))
    usable = variances > NO_VARIANCE * all_variance
    scaled = axes[:, usable] / np.sqrt(variances[usable])
    width, k = len(sums), len(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = n * as_matrix(batch["vec"], width).astype(object) - sums
            deviation = [int(d) if d < 2 ** 63 else None for d in (centred ** 2).sum(axis=1)]
            whitened = np.full((len(centred), k), np.nan)
            whitened[:, usable] = (centred / n).astype(float) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(deviation, pa.int64()),
                 pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    rows = staged(vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in np.flatnonzero(usable).tolist() for j in np.flatnonzero(usable).tolist() if i <= j]
    error = None
    if pairs:
        measured = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))
    explained = F.array(*[F.lit(float(v / all_variance) if all_variance else None).cast("double") for v in variances])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation",
        F.nanvl("value", F.lit(None).cast("double")).alias("whitened"), explained[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
