import numpy as np
import pytest
from pyspark.sql import functions as F

from regnet.operators import matrix as M
from regnet.operators import network as N
from regnet.operators.ordering import exact_percentile, with_global_position
from regnet.sources.tables import Tables


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    ranked = with_global_position(df, [F.col("v")], "pos")
    rows = sorted((r.pos, r.v) for r in ranked.collect())
    assert [p for p, _ in rows] == list(range(1000))
    assert [v for _, v in rows] == list(range(1000))


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "v double")
    assert exact_percentile(df, "v", 0.5) == 2.5
    assert exact_percentile(df, "v", 0.75) == 3.25
    assert exact_percentile(df.limit(0), "v", 0.5) is None


def test_correlation_over_cell_blocks_equals_the_dense_matrix(spark, sf001, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_CELLS", 100)
    monkeypatch.setattr(N, "PRODUCT_TARGETS", 7)
    t = Tables(spark, sf001)
    entries = M.layer_entries(t.counts, "counts", cells=t.cells, genes=t.genes)
    pairs = t.edges.select("tf", "target").distinct().filter(F.col("tf") != F.col("target"))
    n = t.cells.count()
    dense = entries.toPandas().pivot(index="cell_id", columns="gene_id", values="cnt").fillna(0.0)
    moments = {g: (dense[g].sum() / n, (dense[g] ** 2).sum() / n) for g in dense}
    got = N.pair_correlation(pairs, entries, n).collect()
    assert len(got) == pairs.count() and sum(r.rho is not None for r in got) > 1000
    for r in got[::7]:
        (mx, sx), (my, sy) = moments.get(r.tf, (0, 0)), moments.get(r.target, (0, 0))
        variances = (sx - mx * mx) * (sy - my * my)
        if variances > 1e-12:
            rho = ((dense[r.tf] * dense[r.target]).sum() / n - mx * my) / variances ** 0.5
            assert abs(r.rho - rho) < 1e-9
        else:
            assert r.rho is None


def test_correlation_is_planned_without_reading_the_matrix(spark):
    pairs = spark.createDataFrame([("A", "B"), ("A", "C")], "tf string, target string")
    unread = spark.range(3).selectExpr("string(id) cell_id", "'A' gene_id", "double(raise_error('read')) cnt")
    assert N.pair_correlation(pairs, unread, 3).columns == ["tf", "target", "rho"]


def test_values_meet_few_gene_numbers_without_a_shuffle_by_gene(spark):
    # made-up counts: a gene without pairs, a stored zero, and rows without cell, gene or value
    entries = spark.createDataFrame(
        [("c1", "A", 2.0), ("c1", "B", 3.0), ("c2", "A", 1.0), ("c2", "B", 4.0), ("c2", "C", 0.0), ("c1", "other", 9.0),
         ("c1", None, 5.0), ("c3", "A", None)], "cell_id string, gene_id string, cnt double")
    pairs = spark.createDataFrame([("A", "B"), ("A", "C"), ("A", "absent")], "tf string, target string")
    products = N.pair_products(pairs, entries.filter("cnt <> 0"), 3)
    plan = products._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin [gene_id" in plan and "SortMergeJoin [gene_id" not in plan
    assert {(r.tf, r.target): r.sxy for r in products.collect()} == {("A", "B"): 10.0, ("A", "C"): 0.0, ("A", "absent"): 0.0}
    assert N.pair_products(pairs.limit(0), entries, 3).count() == 0
