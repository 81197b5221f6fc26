import os

import pytest

from regnet.plans.pipeline import run_pipeline


def test_pipeline_runs_end_to_end_and_resumes(spark, sf0001, scratch):
    out = os.path.join(scratch, "run")
    first = run_pipeline(spark, sf0001, out, subsample="random", fraction=0.5,
                         infer_edges=True, boosting={"learning_rate": 0.1, "max_rounds": 30},
                         binarize_method=None)
    n_cells = spark.read.parquet(f"{sf0001}/cells.parquet").count()
    calls = first["calls"]
    assert set(calls.columns) == {"cell_id", "regulon", "active"}
    assert first["selection"].count() == n_cells // 2
    assert first["edges"].count() > 0
    n_regulons = first["activity"].select("regulon").distinct().count()
    assert n_regulons > 0
    assert calls.count() == first["activity"].count() == n_cells * n_regulons
    stamps = {d: os.path.getmtime(os.path.join(out, d)) for d in os.listdir(out)}
    again = run_pipeline(spark, sf0001, out, subsample="random", fraction=0.5,
                         infer_edges=True, boosting={"learning_rate": 0.1, "max_rounds": 30},
                         binarize_method=None)
    assert {d: os.path.getmtime(os.path.join(out, d)) for d in os.listdir(out)} == stamps
    assert sorted(map(tuple, again["calls"].collect())) == sorted(map(tuple, calls.collect()))


def test_pipeline_checks_options_first(spark, sf0001, scratch):
    with pytest.raises(ValueError, match="unknown subsampling method"):
        run_pipeline(spark, sf0001, scratch, subsample="kmeans")
    with pytest.raises(ValueError, match="n_cells"):
        run_pipeline(spark, sf0001, scratch, n_cells=0)
    assert os.listdir(scratch) == []


def test_pipeline_with_motif_enrichment_writes_regulon_tables(spark, sf0001, scratch):
    out = run_pipeline(spark, sf0001, os.path.join(scratch, "run"), enrich_motifs=True,
                       binarize_method=None)
    assert out["regulons"].columns == ["tf", "motif_id", "auc", "nes", "motif_similarity_qvalue",
                                       "orthologous_identity", "annotation", "context",
                                       "target_genes", "rank_at_max"]
    from regnet.operators import regulons as R
    flat = out["regulon_tables"].filter("table = 'flat'").count()
    assert flat == R.flatten_regulons(out["regulons"]).count()
