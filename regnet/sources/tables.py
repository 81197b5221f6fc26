"""Schema-checked access to the Parquet tables of one study folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from regnet import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Columns the plan does not use are pruned at the scan and filters on them are
    pushed into the Parquet reader by Catalyst, so callers select and filter freely.
    """
    if name not in schemas.TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(schemas.TABLES)}")
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


class Tables:
    """Lazy handle on the tables of one folder: ``Tables(spark, path).counts``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
