"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from regnet.sinks.writers import default_run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders of the tables staged within the innermost ``settled`` step.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The result has no lineage: a lost executor costs the tasks that ran on it, never the
    steps before the table. So the shuffle files behind it are freed as soon as it is written,
    and a chain of steps needs the disk of its largest one.
    """
    spark = df.sparkSession
    path = default_run_dir(spark, name)
    if _written.get() is not None:
        _written.get().append(path)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def settled(step: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``step`` returns, then delete the tables that were staged on the way to it."""
    spark = SparkSession.active()
    outer = _written.get()
    made: list[str] = []
    _written.set(made)
    try:
        result = staged(step(), name)
    finally:
        _written.set(outer)
    *passing, kept = made
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    for path in passing:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)
    if outer is not None:
        outer.append(kept)
    return result
