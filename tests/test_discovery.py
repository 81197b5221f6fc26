"""The whole run with a lab's own motif collection, against a restatement in SQL and numpy."""

import os

import numpy as np
import pytest

from regnet.operators import binarization as B
from regnet.operators import regulons as R
from regnet.plans.pipeline import regulon_discovery_job
from tests.oracle import duck

THRESHOLD = 5000


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("discovery"))
    return folder, regulon_discovery_job(spark, sf001, folder).toPandas()


@pytest.fixture(scope="module")
def study(sf001, run):
    """The study as the later steps see it: cleaned matrix, kept genes, own motif collection."""
    con = duck(sf001)
    for name, source in (("counts", f"(SELECT *, 'counts' AS layer FROM read_parquet('{run[0]}/prepare/matrix/*.parquet'))"),
                         ("genes", f"read_parquet('{run[0]}/prepare/genes/*.parquet')"),
                         ("rankings", f"read_parquet('{sf001}/custom_rankings.parquet')"),
                         ("motif_annotations", f"read_parquet('{sf001}/custom_motif_annotations.parquet')")):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {source}")
    return con


def leading_edge(module, ranks):
    """Genes of a module up to the rank where a motif's curve exceeds the background most."""
    curves = {m: np.cumsum(np.bincount([r[g] for g in module if r.get(g, THRESHOLD) < THRESHOLD], minlength=THRESHOLD))
              for m, r in ranks.items()}
    stack = np.stack(list(curves.values())).astype(float)
    background = stack.mean(axis=0) + 2 * stack.std(axis=0)
    return {m: {g for g in module if ranks[m].get(g, THRESHOLD) <= np.argmax(c - background)} for m, c in curves.items()}


def test_thresholds_come_from_the_scores(spark, run):
    scores = spark.createDataFrame(run[1][["cell_id", "regulon", "auc"]])
    derived = {r.regulon: r.threshold for r in B.derive_thresholds(scores).collect()}
    used = dict(zip(run[1]["regulon"], run[1]["threshold"]))
    assert used.keys() == derived.keys() and all(abs(used[k] - derived[k]) < 1e-9 for k in used)


def test_user_options_reach_their_steps(spark, sf001, run, tmp_path):
    name = sorted(set(run[1]["regulon"]))[0]
    with pytest.raises(ValueError, match="other options.*overrides"):
        regulon_discovery_job(spark, sf001, run[0], threshold_overrides={name: 0.01})
    calls = regulon_discovery_job(spark, sf001, str(tmp_path), threshold_overrides={name: 0.01},
                                  regulon_filters={"min_nes": 1000.0}, binarize_method=None).toPandas()
    assert set(calls.loc[calls["regulon"] == name, "threshold"]) == {0.01}
    assert spark.read.parquet(f"{tmp_path}/regulon_tables/filtered").count() == 0
    assert spark.read.parquet(f"{tmp_path}/regulon_tables/flat").count() > 0
    again = regulon_discovery_job(spark, sf001, run[0])
    assert again.count() == len(run[1])


def test_a_missing_table_is_an_error_before_anything_is_written(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name != "custom_rankings.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    with pytest.raises(Exception, match="custom_rankings"):
        regulon_discovery_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_regulon_table_has_weights_and_context(spark, run):
    flat = R.flatten_regulons(spark.read.parquet(f"{run[0]}/motifs/regulons")).toPandas()
    assert len(flat) and flat["nes"].min() >= 3 and flat["weight"].gt(0).all()
    assert flat["context"].str.contains("activating|repressing").all() and flat["rank_at_max"].lt(THRESHOLD).all()
