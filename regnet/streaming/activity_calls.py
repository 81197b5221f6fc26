"""On/off calls for activity scores that arrive over time (e.g. newly scored samples).

Thresholds are derived once from a reference batch of scores (a static, one-row-per-
regulon table) and every arriving score row is compared with its regulon's threshold in
a stream-static join: map-only, no state. A running per-regulon share of cells called on
is the one stateful view; its state is one row per regulon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regnet import schemas
from regnet.operators.binarization import binarize


def stream_activity_calls(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``(cell_id, regulon, auc, threshold, active)`` for each arriving score row;
    ``active = 1`` when ``auc > threshold`` (strict); a regulon without a threshold is
    off. ``scores`` is a streaming DataFrame, ``thresholds`` a static one."""
    return binarize(scores, thresholds)


def running_activity_share(calls: DataFrame) -> DataFrame:
    """Cells scored and cells called on per regulon, over everything seen so far."""
    return calls.groupBy("regulon").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("active").cast("long").alias("n_active"))


def start_activity_calls(spark: SparkSession, source_dir: str, thresholds: DataFrame,
                         sink_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Watch ``source_dir`` for Parquet files of activity scores (the ``auc_scores``
    schema) and append their on/off calls as Parquet under ``sink_dir``. Progress is
    kept in ``checkpoint_dir`` (a shared folder on a cluster), so a restarted query
    resumes where it stopped. With ``available_now`` the query processes what is present
    and stops."""
    scores = spark.readStream.schema(schemas.AUC_SCORES).parquet(source_dir)
    calls = stream_activity_calls(scores, thresholds)
    writer = (calls.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
