"""Step outputs: Parquet tables, tab-separated text, one-value-per-line text and JSON.

The outputs of a step lie in one folder with a record of the options and inputs they were made
from. The record says "complete" only after the last output is written, so an interrupted step, also
an interrupted overwrite, is never taken for a finished one. Writing and reading back is also how
long plans are cut: the re-read table has no lineage behind it, so a lost executor never recomputes
earlier steps.
"""

from __future__ import annotations

import json
import logging
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regnet.session import ensure_checkpoint_dir


log = logging.getLogger(__name__)

STEP_RECORD = "step.json"
# Values of a dense matrix that a task holds at a time.
DENSE_VALUES = 1 << 22


def _file_system(spark: SparkSession, path: str):
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(conf), target


def _write_record(spark: SparkSession, folder: str, record: dict) -> None:
    fs, target = _file_system(spark, posixpath.join(folder, STEP_RECORD))
    out = fs.create(target, True)
    out.write(bytearray(json.dumps(record, sort_keys=True).encode()))
    out.close()


def _read_record(spark: SparkSession, folder: str) -> dict | None:
    path = posixpath.join(folder, STEP_RECORD)
    if not _fs_exists(spark, path):
        return None
    text = spark.read.text(path, wholetext=True).first()
    return json.loads(text["value"]) if text and text["value"] else None


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``; it changes when a
    table is written anew. Files are listed by Spark, their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("d"), F.count("*").alias("n")).first()
    return f"{row['n']}-{(row['d'] or 0) & (2 ** 64 - 1):016x}"


def run_step(spark: SparkSession, folder: str, options: dict, write: Callable[[], None],
             overwrite: bool = False) -> bool:
    """Call ``write()`` unless the outputs in ``folder`` are complete; True when it was called.

    Complete outputs of other ``options`` (parameters, digests of inputs) are an error: they are
    neither reused nor replaced without ``overwrite``.
    """
    options = json.loads(json.dumps(options))
    found = None if overwrite else _read_record(spark, folder)
    if found and found["complete"]:
        if found["options"] != options:
            changed = sorted(k for k in options.keys() | found["options"].keys()
                             if options.get(k) != found["options"].get(k))
            raise ValueError(f"{folder} holds results of other options ({', '.join(changed)}); "
                             "set overwrite or choose another folder")
        log.info("outputs present at %s; skipping", folder)
        return False
    _write_record(spark, folder, {"complete": False, "options": options})
    write()
    _write_record(spark, folder, {"complete": True, "options": options})
    return True


def _fs_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def all_outputs_exist(spark: SparkSession, paths: list[str]) -> bool:
    """True when every output folder holds a ``_SUCCESS`` marker."""
    return all(_fs_exists(spark, posixpath.join(p, "_SUCCESS")) for p in paths)


def default_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for a run, under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return posixpath.join(base, "regnet-runs", f"{name}-{stamp}-{uuid.uuid4().hex[:8]}")


def materialize(df: DataFrame, path: str, overwrite: bool = False,
                partition_by: list[str] | None = None, values_per_row: int = 0) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (unless already complete) and read it back.

    Readers decode up to 4,096 rows of a row group at once. Rows with long arrays, of
    ``values_per_row`` values, get row groups of few rows, so that a reader's memory stays bounded.
    """
    spark = df.sparkSession
    if overwrite or not all_outputs_exist(spark, [path]):
        writer = df.write.mode("overwrite")
        if values_per_row:
            writer = writer.option("parquet.block.row.count.limit", max(1, DENSE_VALUES // values_per_row))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def write_tsv(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Tab-separated text with a header line. The rows keep the DataFrame's order: a
    globally sorted DataFrame yields part files that concatenate in sort order."""
    out = df
    if header:
        out = df.toDF(*header)
    out.write.mode("overwrite").option("sep", "\t").option("header", "true").csv(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """One value per line (e.g. the selected barcodes), in the DataFrame's order."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


def write_json_record(df: DataFrame, path: str) -> None:
    """A one-row DataFrame as one JSON object in a single text file."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).coalesce(1) \
        .write.mode("overwrite").text(path)


def dense_rows(long: DataFrame, rows: DataFrame, columns: DataFrame, row_key: str = "cell_id",
               column_key: str = "gene_id", value: str = "cnt", name: str = "cnts") -> DataFrame:
    """``rows`` with an array ``name`` of one value per column, 0 where ``long`` has none.

    ``columns`` holds the column keys with their 0-based ``place``. Each row's own values are
    gathered, at most one per column, and put in their places of an empty row.
    """
    n_columns = columns.count()
    sparse = (long.join(columns.select(column_key, "place"), column_key).groupBy(row_key)
              .agg(F.collect_list(F.col("place").cast("int")).alias("places"),
                   F.collect_list(F.col(value).cast("double")).alias("values")))
    every_row = rows.join(sparse, row_key, "left")
    at_once = max(1, DENSE_VALUES // max(1, n_columns))
    kept = rows.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                places, values = part["places"], part["values"]
                dense = np.zeros((part.num_rows, n_columns))
                row = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(places), 0).to_numpy())
                dense[row, places.flatten().to_numpy()] = values.flatten().to_numpy()
                ends = pa.array(np.arange(part.num_rows + 1) * n_columns, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in kept), pa.ListArray.from_arrays(ends, pa.array(dense.ravel()))],
                    [*kept, name])

    schema = T.StructType([*rows.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))])
    return every_row.mapInArrow(fill, schema)


def write_wide_text(dense: DataFrame, names: list[str], path: str, row_key: str = "cell_id",
                    position: str = "position", values: str = "cnts") -> None:
    """Tab-separated text of dense rows in the order of their position. The first line is an empty
    field and the column names. The part files, read in name order, are one such text."""
    spark = dense.sparkSession
    header = spark.createDataFrame([(-1, "\t".join(["", *names]))], "place long, value string")
    lines = dense.select(F.col(position).cast("long").alias("place"), F.concat_ws(
        "\t", F.col(row_key), F.col(values).cast("array<string>")).alias("value"))
    header.unionByName(lines).orderBy("place").select("value").write.mode("overwrite").text(path)
