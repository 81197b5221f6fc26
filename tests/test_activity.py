import numpy as np
import pytest
from regnet.operators import binarization as B
from regnet.plans import activity_reports as Q

NAMES = ["gene_ranks_in_cell", "aucell_scores", "activity_matrix", "active_cells_from_counts",
         "auc_value_histogram", "auc_ecdf", "unimodal_thresholds", "regulon_activity_share"]


def test_overrides(spark, sf001):
    th = Q.unimodal_thresholds(spark, sf001)
    first = sorted(r.regulon for r in th.collect())[0]
    out = {r.regulon: (r.threshold, r.overridden) for r in B.apply_overrides(th, {first: 0.5}).collect()}
    assert out[first] == (0.5, True)
    assert sum(1 for v in out.values() if v[1]) == 1
    with pytest.raises(ValueError, match="no_such"):
        B.apply_overrides(th, {"no_such(+)": 0.1})


def test_binarize_is_strict(spark):
    scores = spark.createDataFrame([("c1", "R(+)", 0.5), ("c2", "R(+)", 0.6)],
                                   "cell_id string, regulon string, auc double")
    th = spark.createDataFrame([("R(+)", 0.5)], "regulon string, threshold double")
    got = {r.cell_id: r.active for r in B.binarize(scores, th).collect()}
    assert got == {"c1": 0, "c2": 1}


def test_on_fraction_leaves_out_unlisted_cells(spark, monkeypatch):
    class Study:
        def __init__(self, *_):
            self.auc_scores = spark.createDataFrame(
                [("c1", "r", 0.5), ("c2", "r", 0.1), ("c3", "r", 0.1)], "cell_id string, regulon string, auc double")
            self.cells = spark.createDataFrame([("c1", "T"), ("c2", None)], "cell_id string, cell_type string")

    monkeypatch.setattr(Q, "Tables", Study)
    found = Q.regulon_on_fraction_by_cell_type(spark, "study").collect()
    assert {(r.cell_type, r.n_cells) for r in found} == {("T", 1), (None, 1)}


def test_specificity_equals_the_full_divergence(spark, sf001):
    got = {(r.regulon, r.cell_type): (r.specificity, r.n_cells) for r in Q.regulon_specificity(spark, sf001).collect()}
    types = {r.cell_id: r.cell_type for r in spark.read.parquet(f"{sf001}/cells.parquet").collect() if r.cell_type is not None}
    scores = spark.read.parquet(f"{sf001}/auc_scores.parquet").toPandas()
    scores = scores[scores["cell_id"].isin(types)].assign(t=lambda d: d["cell_id"].map(types))
    expected = {}
    for regulon, rows in scores.groupby("regulon"):
        total = rows["auc"].sum()
        for t in set(rows["t"]):
            inside = (rows["t"] == t).to_numpy()
            if total == 0:
                expected[regulon, t] = (None, inside.sum())
                continue
            p, q = rows["auc"].to_numpy() / total, inside / inside.sum()
            m = (p + q) / 2
            d = sum((x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum() for x in (p, q)) / 2
            expected[regulon, t] = (1 - np.sqrt(d), inside.sum())
    assert got.keys() == expected.keys() and any(v is None for v, _ in got.values())
    for key, (value, n) in expected.items():
        assert got[key][1] == n and (got[key][0] is None if value is None else abs(got[key][0] - value) < 1e-9)
