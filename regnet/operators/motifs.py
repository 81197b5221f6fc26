"""Motif enrichment of TF modules against motif ranking databases.

For a database with ``G`` ranked genes the recovery cutoff is
``round_half_even(0.05 * G) - 1``. The AUC of a module's genes ``S`` in a motif ranking
is ``sum_{g in S, r_g < cutoff} (cutoff - r_g) / ((cutoff + 1) * |S|)``, so only ranking
rows below the cutoff are read: the per-database cutoffs become a literal predicate on
``(db, rnk)`` that the Parquet scan evaluates (row groups of a ranking store sorted by
rank are skipped whole). Scores are summed per (module, db, motif) with map-side combine;
motifs without hits score 0 and are added by joining the (bounded) motif list per db.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

MODULE_KEY = ["tf", "rule", "direction"]


def db_cutoffs(rankings: DataFrame, auc_threshold: float = 0.05) -> dict[str, tuple[int, int]]:
    """Per database: (number of ranked genes, rank cutoff). One row per db to the driver."""
    stats = rankings.groupBy("db").agg(F.countDistinct("gene_id").alias("g")).collect()
    return {r["db"]: (r["g"], int(round(auc_threshold * r["g"])) - 1) for r in stats}


def module_auc(modules: DataFrame, rankings: DataFrame, auc_threshold: float = 0.05,
               min_overlap: float = 0.8) -> DataFrame:
    """AUC of each module in each motif ranking of each database, zeros included.

    A module is skipped for a database holding fewer than ``min_overlap`` of its genes.
    """
    spark = modules.sparkSession
    cut = db_cutoffs(rankings, auc_threshold)
    if not cut:
        return spark.createDataFrame(
            [], "tf string, rule string, direction string, db string, motif_id string, auc double")
    cut_df = F.broadcast(spark.createDataFrame([(db, c) for db, (_, c) in cut.items()],
                                               "db string, cutoff int"))
    members = modules.select(*MODULE_KEY, F.col("gene").alias("gene_id")).distinct()
    size = members.groupBy(*MODULE_KEY).agg(F.count(F.lit(1)).alias("n_module"))
    db_genes = rankings.select("db", "gene_id").distinct()
    in_db = members.join(db_genes, "gene_id")
    overlap = in_db.groupBy(*MODULE_KEY, "db").agg(F.count(F.lit(1)).alias("n_in_db"))
    kept = overlap.join(size, MODULE_KEY).filter(
        F.col("n_in_db") >= F.lit(min_overlap) * F.col("n_module")).join(cut_df, "db")

    below = reduce(lambda a, b: a | b, [(F.col("db") == db) & (F.col("rnk") < c)
                                        for db, (_, c) in cut.items()])
    top = rankings.filter(below).select("db", "motif_id", "gene_id", "rnk")
    hits = (in_db.join(top, ["db", "gene_id"]).join(cut_df, "db")
            .groupBy(*MODULE_KEY, "db", "motif_id")
            .agg(F.sum(F.col("cutoff") - F.col("rnk")).alias("s")))
    motifs = rankings.select("db", "motif_id").distinct()
    grid = kept.join(motifs, "db")
    return grid.join(hits, MODULE_KEY + ["db", "motif_id"], "left").select(
        *MODULE_KEY, "db", "motif_id",
        (F.coalesce(F.col("s"), F.lit(0)) / ((F.col("cutoff") + 1) * F.col("n_in_db")))
        .alias("auc"))


def motif_nes(aucs: DataFrame) -> DataFrame:
    """Normalised enrichment: (auc - mean) / population sd over the motifs of the same
    module and database; null when the sd is 0. The statistics are window aggregates
    over one partitioning by module and database (a group holds one row per motif), so
    the scores are computed once."""
    key = MODULE_KEY + ["db"]
    group = Window.partitionBy(*key)
    mu, sd = F.avg("auc").over(group), F.stddev_pop("auc").over(group)
    return aucs.select(*key, "motif_id", "auc",
                       F.when(sd > 0, (F.col("auc") - mu) / sd).alias("nes"))


def usable_annotations(annotations: DataFrame, max_qvalue: float = 0.001,
                       min_identity: float = 0.0) -> DataFrame:
    """Motif-TF links passing the similarity and orthology cut; one row per (motif, tf):
    smallest q-value, then largest identity, then annotation ascending (null last)."""
    ok = annotations.filter((F.col("motif_similarity_qvalue") <= max_qvalue)
                            & (F.col("orthologous_identity") >= min_identity))
    key = F.struct(
        F.col("motif_similarity_qvalue").alias("q"),
        (-F.col("orthologous_identity")).alias("neg_identity"),
        F.col("annotation").isNull().alias("no_annotation"),
        F.col("annotation").alias("annotation"),
        F.col("orthologous_identity").alias("identity"))
    best = ok.groupBy("motif_id", "tf").agg(F.min(key).alias("b"))
    return best.select("motif_id", "tf", F.col("b.q").alias("motif_similarity_qvalue"),
                       F.col("b.identity").alias("orthologous_identity"),
                       F.col("b.annotation").alias("annotation"))


def _module_hits(modules: DataFrame, rankings: DataFrame, rank_threshold: int) -> DataFrame:
    """``(module key, db, motif_id, gene_id, rnk)`` for module genes ranked below
    ``rank_threshold``; the predicate on ``rnk`` reaches the Parquet scan."""
    members = modules.select(*MODULE_KEY, F.col("gene").alias("gene_id")).distinct()
    top = rankings.filter(F.col("rnk") < F.lit(rank_threshold)).select(
        "db", "motif_id", "gene_id", "rnk")
    return members.join(top, "gene_id")


def recovery_background(hits: DataFrame, n_motifs: DataFrame) -> DataFrame:
    """Mean + 2 population sd over all motifs of a database of the recovery curves of a
    module, at every rank where some curve steps: ``(module key, db, rnk, avg2std)``.

    A curve counts the module genes found up to a rank. Its ``k``-th hit raises the curve
    by 1 and its square by ``2k - 1``, so the sum of curves and of squared curves over
    motifs are running sums of per-rank event totals: cost grows with hits, not with
    motifs x ranks. Motifs without hits add zeros through the motif count.
    """
    key = MODULE_KEY + ["db"]
    k = F.row_number().over(Window.partitionBy(*key, "motif_id").orderBy("rnk", "gene_id"))
    events = (hits.withColumn("k", k)
              .groupBy(*key, "rnk")
              .agg(F.count(F.lit(1)).alias("d1"), F.sum(2 * F.col("k") - 1).alias("d2")))
    upto = Window.partitionBy(*key).orderBy("rnk").rowsBetween(Window.unboundedPreceding, 0)
    running = events.select(*key, "rnk", F.sum("d1").over(upto).alias("s1"),
                            F.sum("d2").over(upto).alias("s2")).join(F.broadcast(n_motifs), "db")
    mean = F.col("s1") / F.col("m")
    var = F.greatest(F.col("s2") / F.col("m") - mean * mean, F.lit(0.0))
    return running.select(*key, "rnk", (mean + 2.0 * F.sqrt(var)).alias("avg2std"))


def leading_edges(hits: DataFrame, background: DataFrame, motifs: DataFrame) -> DataFrame:
    """For each (module, db, motif) of ``motifs``: ``rank_at_max``, the rank where the
    motif's recovery curve exceeds the background by the most (smallest rank on ties),
    and the module genes ranked up to it: ``(module key, db, motif_id, rank_at_max,
    gene_id, rnk)``.

    Both curves are constant between the ranks where the background steps, and every
    hit of the motif is such a rank, so only those ranks (and rank 0) are evaluated. A
    motif whose best rank precedes its first hit has no leading-edge genes.

    A task holds the background of one module, which has at most one value per rank, and the
    module's hits in its enriched motifs; each motif is read off against the same array.
    """
    key = MODULE_KEY + ["db"]
    own = hits.join(motifs.select(*key, "motif_id"), key + ["motif_id"], "left_semi") \
        .select(*key, "motif_id", "gene_id", "rnk")
    result = T.StructType(own.schema.fields + [T.StructField("rank_at_max", own.schema["rnk"].dataType)])

    def up_to_best_rank(found: pd.DataFrame, curve: pd.DataFrame) -> pd.DataFrame:
        if found.empty:
            return pd.DataFrame(columns=result.names)
        curve = curve.sort_values("rnk")
        ranks, expected = curve["rnk"].to_numpy(), curve["avg2std"].to_numpy()
        if not len(ranks) or ranks[0] > 0:      # where no curve steps at 0, both curves are 0 there
            ranks, expected = np.append(0, ranks), np.append(0.0, expected)

        def best_rank(rnk: pd.Series) -> int:
            recovered = np.searchsorted(np.sort(rnk.to_numpy()), ranks, side="right")
            return ranks[np.argmax(recovered - expected)]

        best = found.groupby("motif_id")["rnk"].transform(best_rank)
        return found.assign(rank_at_max=best)[found["rnk"] <= best]

    # Both sides come from the same hits; new columns tell them apart.
    curves = background.toDF(*background.columns)
    return own.toDF(*own.columns).groupBy(*key).cogroup(curves.groupBy(*key)) \
        .applyInPandas(up_to_best_rank, result)


def _python_list_text(pairs: Column) -> Column:
    """``[('GENE', 0.5), ...]`` text of an ``array<struct<target, weight>>``; names holding
    a single quote are written in double quotes."""
    items = F.transform(pairs, lambda p: F.concat(
        F.lit("("),
        F.when(F.instr(p["target"], "'") > 0, F.concat(F.lit('"'), p["target"], F.lit('"')))
        .otherwise(F.concat(F.lit("'"), p["target"], F.lit("'"))),
        F.lit(", "), p["weight"].cast("string"), F.lit(")")))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def regulons_from_enrichment(modules: DataFrame, edges: DataFrame, rankings: DataFrame,
                             annotations: DataFrame, nes_threshold: float = 3.0,
                             auc_threshold: float = 0.05, rank_threshold: int = 5000,
                             max_qvalue: float = 0.001, min_identity: float = 0.0) -> DataFrame:
    """Regulons: for each module of a TF and each motif enriched in it (NES at least
    ``nes_threshold``) and annotated to that TF, the leading-edge module genes.

    Output has the layout of the regulon table written by enrichment runs (``tf,
    motif_id, auc, nes, motif_similarity_qvalue, orthologous_identity, annotation,
    context, target_genes, rank_at_max``) with ``context`` and ``target_genes`` as text,
    so the regulon-table steps read it like any stored run. Target weights are the edge
    importances (1.0 for the TF itself); targets are listed by weight, highest first. A
    (TF, motif) enriched in several modules or databases has a row for each, told apart by
    ``context``; :func:`regnet.operators.regulons.deduplicate_regulons` chooses among them.
    """
    key = MODULE_KEY + ["db"]
    nes = motif_nes(module_auc(modules, rankings, auc_threshold))
    usable = usable_annotations(annotations, max_qvalue, min_identity)
    enriched = (nes.filter((F.col("nes") >= F.lit(nes_threshold)) & ~F.isnan("nes"))
                .join(usable, ["motif_id", "tf"]))
    n_motifs = rankings.groupBy("db").agg(F.countDistinct("motif_id").alias("m"))
    hits = _module_hits(modules, rankings, rank_threshold)
    edges_w = edges.select("tf", F.col("target").alias("gene_id"), F.col("importance").alias("w"))
    lead = leading_edges(hits.join(enriched.select(*key).distinct(), key, "left_semi"),
                         recovery_background(hits, n_motifs), enriched)
    weighted = lead.join(edges_w, ["tf", "gene_id"], "left").select(
        *key, "motif_id", "rank_at_max", "gene_id",
        F.when(F.col("gene_id") == F.col("tf"), F.lit(1.0)).otherwise(F.col("w")).alias("w"))
    targets = weighted.groupBy(*key, "motif_id").agg(
        F.first("rank_at_max").alias("rank_at_max"),
        F.sort_array(F.collect_list(F.struct((-F.col("w")).alias("nw"),
                                             F.col("gene_id").alias("target"),
                                             F.col("w").alias("weight")))).alias("t"))
    context = F.concat(F.lit("frozenset({'"), F.concat_ws("', '", F.col("direction"), F.col("rule"),
                                                          F.col("db")), F.lit("'})"))
    return enriched.join(targets, key + ["motif_id"]).select(
        "tf", "motif_id", "auc", "nes", "motif_similarity_qvalue", "orthologous_identity",
        "annotation", context.alias("context"),
        _python_list_text(F.transform("t", lambda e: F.struct(e["target"].alias("target"),
                                                               e["weight"].alias("weight"))))
        .alias("target_genes"),
        F.col("rank_at_max").cast("int").alias("rank_at_max"))


def motif_leading_edges(modules: DataFrame, rankings: DataFrame, nes_threshold: float = 3.0,
                        auc_threshold: float = 0.05, rank_threshold: int = 5000) -> DataFrame:
    """For each module and each motif enriched in it (NES at least ``nes_threshold``):
    ``rank_at_max`` and the leading-edge genes, one row per gene with its rank."""
    key = MODULE_KEY + ["db"]
    nes = motif_nes(module_auc(modules, rankings, auc_threshold))
    enriched = nes.filter((F.col("nes") >= F.lit(nes_threshold)) & ~F.isnan("nes"))
    n_motifs = rankings.groupBy("db").agg(F.countDistinct("motif_id").alias("m"))
    hits = _module_hits(modules, rankings, rank_threshold)
    lead = leading_edges(hits.join(enriched.select(*key).distinct(), key, "left_semi"),
                         recovery_background(hits, n_motifs), enriched)
    return lead.join(enriched, key + ["motif_id"]).select(
        *key, "motif_id", "nes", F.col("rank_at_max").cast("int").alias("rank_at_max"),
        F.col("gene_id").alias("gene"), F.col("rnk").cast("int").alias("rnk"))
