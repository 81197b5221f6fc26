import numpy as np
import pytest

from regnet.operators import binarization as B


def _made_up_scores(spark):
    # made-up activity scores: a clearly bimodal, a unimodal and a constant regulon
    rng = np.random.default_rng(7)
    rows = []
    bi = np.round(np.concatenate([rng.normal(0.05, 0.01, 300), rng.normal(0.3, 0.02, 200)]), 3)
    uni = np.round(rng.normal(0.2, 0.03, 500), 3)
    for i, v in enumerate(bi):
        rows.append((f"c{i}", "bi(+)", float(max(v, 0.0))))
    for i, v in enumerate(uni):
        rows.append((f"c{i}", "uni(+)", float(max(v, 0.0))))
    for i in range(500):
        rows.append((f"c{i}", "flat(+)", 0.0))
    return spark.createDataFrame(rows, "cell_id string, regulon string, auc double"), uni


def test_adaptive_thresholds_on_made_up_scores(spark):
    scores, uni = _made_up_scores(spark)
    got = {r.regulon: r for r in B.derive_thresholds(scores, n_null=200, seed=1).collect()}
    assert got["bi(+)"].bimodal and 0.08 < got["bi(+)"].threshold < 0.25
    assert got["bi(+)"].p_value <= 0.05
    assert not got["uni(+)"].bimodal
    assert got["uni(+)"].threshold == pytest.approx(uni.mean() + 2 * uni.std(), rel=1e-9)
    assert not got["flat(+)"].bimodal and got["flat(+)"].p_value is None
    assert got["flat(+)"].threshold == 0.0 and got["flat(+)"].dip == 0.0


def test_adaptive_thresholds_do_not_depend_on_partitioning(spark):
    scores, _ = _made_up_scores(spark)
    one = sorted(tuple(r) for r in B.derive_thresholds(scores.repartition(1), n_null=100).collect())
    many = sorted(tuple(r) for r in B.derive_thresholds(scores.repartition(7), n_null=100).collect())
    assert one == many


def test_bic_method_and_unknown_method(spark):
    scores, _ = _made_up_scores(spark)
    got = {r.regulon: r for r in B.derive_thresholds(scores, method="bic").collect()}
    assert got["bi(+)"].bimodal and 0.08 < got["bi(+)"].threshold < 0.25
    assert not got["flat(+)"].bimodal
    with pytest.raises(ValueError):
        B.derive_thresholds(scores, method="median")
