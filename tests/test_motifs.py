import pytest


def test_leading_edges_match_brute_force_curves(spark):
    # made-up rankings: one database, 12 motifs, each a random permutation of 60 genes
    import numpy as np
    from pyspark.sql import functions as F

    from regnet.operators import motifs as MO

    rng = np.random.default_rng(2)
    genes = [f"g{i:02d}" for i in range(60)]
    module = genes[:10]
    rows = []
    perms = {}
    for m in range(12):
        perm = rng.permutation(60)
        perms[f"m{m:02d}"] = perm
        rows += [("db1", f"m{m:02d}", genes[g], int(r)) for r, g in enumerate(perm)]
    rankings = spark.createDataFrame(rows, "db string, motif_id string, gene_id string, rnk int")
    modules = spark.createDataFrame([("T", "top50", "activating", g) for g in module],
                                    "tf string, rule string, direction string, gene string")
    threshold = 40
    hits = MO._module_hits(modules, rankings, threshold)
    n_motifs = rankings.groupBy("db").agg(F.countDistinct("motif_id").alias("m"))
    chosen = spark.createDataFrame([("T", "top50", "activating", "db1", m) for m in perms],
                                   "tf string, rule string, direction string, db string, "
                                   "motif_id string")
    got = {}
    for r in MO.leading_edges(hits, MO.recovery_background(hits, n_motifs), chosen).collect():
        got.setdefault(r.motif_id, (r.rank_at_max, set()))[1].add(r.gene_id)

    # brute force: full recovery curves over ranks 0..threshold-1
    curves = {}
    for m, perm in perms.items():
        rank_of = {genes[g]: r for r, g in enumerate(perm)}
        in_module = np.zeros(threshold)
        for g in module:
            if rank_of[g] < threshold:
                in_module[rank_of[g]] += 1
        curves[m] = (np.cumsum(in_module), rank_of)
    stack = np.stack([c for c, _ in curves.values()])
    background = stack.mean(axis=0) + 2 * stack.std(axis=0)
    for m, (curve, rank_of) in curves.items():
        best = int(np.argmax(curve - background))
        want_genes = {g for g in module if rank_of[g] <= best}
        if not want_genes:
            assert m not in got
        else:
            assert got[m] == (best, want_genes), m
    assert any(genes_ for _, genes_ in got.values())


def test_enriched_regulons_read_back_as_regulon_table(spark):
    # made-up study: motif m00 ranks the module genes first, eleven others at random
    import numpy as np

    from regnet.operators import motifs as MO
    from regnet.operators import regulons as R

    rng = np.random.default_rng(4)
    genes = [f"g{i:03d}" for i in range(200)]
    module = genes[:25]
    rows = []
    for m in range(12):
        perm = list(range(200)) if m == 0 else list(rng.permutation(200))
        rows += [("db1", f"m{m:02d}", genes[g], int(r)) for r, g in enumerate(perm)]
    rankings = spark.createDataFrame(rows, "db string, motif_id string, gene_id string, rnk int")
    modules = spark.createDataFrame([("g000", "top50", "activating", g) for g in module],
                                    "tf string, rule string, direction string, gene string")
    edges = spark.createDataFrame([("g000", g, float(30 - i)) for i, g in enumerate(module[1:])],
                                  "tf string, target string, importance double")
    annotations = spark.createDataFrame(
        [("m00", "g000", 0.0, 1.0, "gene is directly annotated")],
        "motif_id string, tf string, motif_similarity_qvalue double, "
        "orthologous_identity double, annotation string")
    out = MO.regulons_from_enrichment(modules, edges, rankings, annotations,
                                      nes_threshold=2.0, rank_threshold=100)
    rows = out.collect()
    assert [(r.tf, r.motif_id) for r in rows] == [("g000", "m00")]
    assert "activating" in rows[0].context and rows[0].nes >= 2.0
    flat = R.flatten_regulons(out).collect()
    assert {r.target for r in flat} <= set(module) and len(flat) == flat[0].n_targets > 0
    weights = {r.target: r.weight for r in flat}
    assert weights.get("g000", 1.0) == 1.0 and all(w > 0 for w in weights.values())


def test_every_enriched_module_has_its_regulon(spark):
    # made-up study: motif m00 ranks the genes of two modules of one TF first
    import numpy as np

    from regnet.operators import motifs as MO
    from regnet.operators import regulons as R

    rng = np.random.default_rng(4)
    genes = [f"g{i:03d}" for i in range(200)]
    parts = {"top50": genes[:20], "top5perTarget": genes[10:30]}
    rows = []
    for m in range(12):
        perm = list(range(200)) if m == 0 else list(rng.permutation(200))
        rows += [("db1", f"m{m:02d}", genes[g], int(r)) for r, g in enumerate(perm)]
    rankings = spark.createDataFrame(rows, "db string, motif_id string, gene_id string, rnk int")
    modules = spark.createDataFrame([("g000", rule, "activating", g) for rule, part in parts.items() for g in part],
                                    "tf string, rule string, direction string, gene string")
    edges = spark.createDataFrame([("g000", g, float(40 - i)) for i, g in enumerate(genes[1:30])],
                                  "tf string, target string, importance double")
    annotations = spark.createDataFrame(
        [("m00", "g000", 0.0, 1.0, "gene is directly annotated")],
        "motif_id string, tf string, motif_similarity_qvalue double, "
        "orthologous_identity double, annotation string")
    out = MO.regulons_from_enrichment(modules, edges, rankings, annotations, nes_threshold=2.0,
                                      auc_threshold=0.2, rank_threshold=100)
    flat = R.flatten_regulons(out)
    found = {rule: {r.target for r in flat.collect() if f"'{rule}'" in r.context} for rule in parts}
    assert found == {rule: set(part) for rule, part in parts.items()}
    best = R.deduplicate_regulons(flat).collect()
    assert sorted(r.target for r in best) == genes[:30]
