"""Questions put to blocks of data: each block is held by one task, questions stream past it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def answer_from_blocks(data: DataFrame, questions: DataFrame, load: Callable[[pa.Table], object],
                       answer: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]],
                       schema: str) -> DataFrame:
    """``answer(load(rows of a block), questions to it)`` for every ``block`` of ``data``.

    Both tables have a column ``block``; their other columns have different names. A task
    reads a block's data first and then its questions in batches, so it needs memory for one
    block and one batch, however many questions there are. A question to a block without
    data has no answer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, loaded = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["block"].to_numpy()
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(start, end - start)
                if keys[start] != block:
                    block, rows, loaded = keys[start], [], None
                if not asks[start]:
                    rows.append(part)
                    continue
                if rows:
                    loaded, rows = load(pa.Table.from_batches(rows)), []
                if loaded is not None:
                    yield from answer(loaded, part)

    def filled(rows: DataFrame, others: DataFrame) -> DataFrame:
        # lists are empty, not null: Spark's size check of an Arrow batch takes time that grows
        # with the square of the length of a run of null lists
        return rows.select("*", *[
            (F.array() if isinstance(field.dataType, ArrayType) else F.lit(None)).cast(field.dataType)
            .alias(field.name) for field in others.schema if field.name not in rows.columns])

    both = filled(data.withColumn("asks", F.lit(False)), questions).unionByName(
        filled(questions.withColumn("asks", F.lit(True)), data))
    return (both.repartition("block").sortWithinPartitions("block", "asks")
            .mapInArrow(run, schema))
