import os

from regnet.operators import binarization as B
from regnet.streaming import start_activity_calls


def test_streamed_calls_equal_batch_calls(spark, sf001, scratch):
    scores = spark.read.parquet(f"{sf001}/auc_scores.parquet")
    thresholds = B.unimodal_thresholds(scores)
    source = os.path.join(scratch, "incoming")
    # two arrivals of the stored scores, split by regulon name
    scores.filter("regulon < 'M'").write.parquet(os.path.join(source, "part1"))
    scores.filter("regulon >= 'M'").write.parquet(os.path.join(source, "part2"))
    sink = os.path.join(scratch, "calls")
    query = start_activity_calls(spark, os.path.join(source, "*"), thresholds, sink,
                                 os.path.join(scratch, "progress"))
    query.awaitTermination(300)
    got = sorted(tuple(r) for r in spark.read.parquet(sink)
                 .select("cell_id", "regulon", "active").collect())
    want = sorted(tuple(r) for r in B.binarize(scores, thresholds)
                  .select("cell_id", "regulon", "active").collect())
    assert got == want and len(got) > 0
