"""Invariants of key queries on the small tables with nulls, repeated rows and keys."""

import os

import pytest
from pyspark.sql import functions as F

from regnet.plans import activity_reports


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_calls_keep_shape_and_are_binary(spark, odd):
    scores = spark.read.parquet(f"{odd}/auc_scores.parquet")
    calls = activity_reports.binarize_with_thresholds(spark, odd)
    assert calls.count() == scores.count()
    assert {r.active for r in calls.select("active").distinct().collect()} <= {0, 1}


def test_adaptive_thresholds_cover_every_regulon(spark, odd):
    regulons = spark.read.parquet(f"{odd}/auc_scores.parquet").select("regulon").distinct()
    got = activity_reports.adaptive_thresholds(spark, odd)
    assert got.count() == regulons.count()
    assert got.filter(F.col("threshold").isNull()).count() == 0
