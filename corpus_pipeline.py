"""From raw documents to a training mix: quality, lines, near copies, benchmarks, sources.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written before
the next stage reads it. ``data_dir`` also holds the ``benchmark`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnet.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    quality_rules,
    queries,
    source_mixing,
)
from regnet.llm.staging import settled


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.good_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; full copies go."""
    return line_dedup.without_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, queries.table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix; a document appears once per pass through it. ``position`` rises in reading
    order, which a table doesn't keep by itself."""
    mix = source_mixing.mixed_documents(docs, queries.SOURCE_WEIGHTS)
    return mix.withColumn("position", F.monotonically_increasing_id())


STAGES = [
    ("quality_rules", good_quality),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder."""
    return _after(STAGES, spark, data_dir)


def _after(stages: list, spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents after ``stages``. What a stage read is deleted once its result is written."""
    if not stages:
        return queries.table(spark, data_dir, "documents")
    *earlier, (name, stage) = stages
    return settled(lambda: stage(spark, _after(earlier, spark, data_dir), data_dir), name)
