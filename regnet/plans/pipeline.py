"""The whole regulon analysis as one resumable run.

Order: prepare the matrix -> (subsample cells) -> edges -> regulons -> regulon tables ->
score every cell of the full matrix -> on/off calls. Each step writes its outputs under
the run folder and is skipped when they are complete, so a stopped run resumes at the
first missing step and a lost executor never repeats finished steps. Edges and regulons
are either inferred here (boosted edges on the subset matrix; motif enrichment of TF
modules) or taken from the study tables when an earlier run produced them. Every step works on the
genes that the prepared matrix keeps.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnet.operators import motifs as MO
from regnet.operators import network as N
from regnet.operators.boosting import boosted_edges
from regnet.plans import jobs
from regnet.sinks.writers import default_run_dir, materialize, run_step
from regnet.sources.tables import Tables

SUBSAMPLE_METHODS = (None, "random", "stratified", "geosketch")


def find_regulons(matrix: DataFrame, n_cells: int, genes: DataFrame, edges: DataFrame, rankings: DataFrame,
                  annotations: DataFrame, **limits) -> DataFrame:
    """Regulons from motif enrichment of the TF modules of ``edges``, in regulon-table layout.

    Modules are built from edges between ``genes`` and split by the correlation of TF and target over
    the ``n_cells`` cells of ``matrix``. ``limits`` are those of
    :func:`regnet.operators.motifs.regulons_from_enrichment`.
    """
    clean = N.clean_edges(edges)
    pairs = (clean.select("tf", "target").join(genes.select(F.col("gene_id").alias("tf")), "tf", "left_semi")
             .join(genes.select(F.col("gene_id").alias("target")), "target", "left_semi"))
    modules = N.module_members(clean, N.pair_correlation(pairs, matrix, n_cells))
    return MO.regulons_from_enrichment(modules, clean, rankings, annotations, **limits)


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str,
                 subsample: str | None = None, n_cells: int | None = None,
                 fraction: float | None = 0.1, seed: int = 42,
                 infer_edges: bool = False, enrich_motifs: bool = False,
                 boosting: dict | None = None, binarize_method: str | None = "hdt",
                 threshold_overrides: dict[str, float] | None = None,
                 rankings: str = "rankings", annotations: str = "motif_annotations",
                 enrichment: dict | None = None, regulon_filters: dict | None = None,
                 auc_threshold: float = 0.05, overwrite: bool = False) -> dict[str, DataFrame]:
    """Run every step and return its main outputs by name (``matrix``, ``genes``, ``selection``,
    ``edges``, ``regulons``, ``regulon_tables``, ``activity``, ``thresholds``, ``calls``).

    ``rankings`` and ``annotations`` name the study tables of the motif collection. ``enrichment``
    holds limits of motif enrichment (``nes_threshold``, ``rank_threshold``, ``max_qvalue``,
    ``min_identity``), ``regulon_filters`` those of the filtered regulon tables,
    ``threshold_overrides`` on/off thresholds of single regulons. An unknown subsampling method or a
    subsample size below 1 is an error before any job starts; a missing table is one before its
    step writes anything.
    """
    if subsample not in SUBSAMPLE_METHODS:
        raise ValueError(f"unknown subsampling method {subsample!r}; choose one of "
                         f"{[m for m in SUBSAMPLE_METHODS if m]}")
    if n_cells is not None and n_cells < 1:
        raise ValueError("n_cells must be at least 1")
    t = Tables(spark, data_dir)
    out: dict[str, DataFrame] = {}

    def path(name: str) -> str:
        return posixpath.join(out_dir, name)

    def read(name: str) -> DataFrame:
        return spark.read.parquet(path(name))

    used = ["counts", "genes", "cells", rankings] + [annotations] * enrich_motifs \
        + ["tfs" if infer_edges else "edges"] * (infer_edges or enrich_motifs) + ["regulons"] * (not enrich_motifs)
    tables = jobs.tables_digest(spark, data_dir, *used)
    out["matrix"] = jobs.prepare_expression_matrix_job(spark, data_dir, path("prepare"), overwrite, rankings)
    out["genes"] = read("prepare/genes")
    network_matrix, cells = out["matrix"], t.cells
    if subsample:
        cells = out["selection"] = jobs.subsample_cells_job(
            spark, data_dir, path("subsample"), method=subsample, n=n_cells,
            fraction=fraction if n_cells is None else None, seed=seed, overwrite=overwrite, rankings=rankings)
        network_matrix = read("subsample/subset_matrix")
    options = {"tables": tables, "subsample": [subsample, n_cells, fraction] if subsample else None, "seed": seed,
               "boosting": boosting if infer_edges else None}

    out["edges"] = t.edges
    if infer_edges:
        run_step(spark, path("edges"), options, lambda: materialize(
            boosted_edges(network_matrix, t.tfs, seed=seed, **(boosting or {})), path("edges/adjacencies"),
            overwrite=True), overwrite)
        out["edges"] = read("edges/adjacencies")

    found = None
    if enrich_motifs:
        run_step(spark, path("motifs"), options | {"enrichment": enrichment}, lambda: materialize(
            find_regulons(network_matrix, cells.select("cell_id").distinct().count(), out["genes"], out["edges"],
                          getattr(t, rankings), getattr(t, annotations), **(enrichment or {})),
            path("motifs/regulons"), overwrite=True), overwrite)
        found = read("motifs/regulons")
    out["regulons"] = t.regulons if found is None else found

    out["regulon_tables"] = jobs.regulon_tables_job(
        spark, data_dir, path("regulon_tables"), overwrite, found, **(regulon_filters or {}))
    out["activity"] = jobs.score_regulon_activity_job(
        spark, data_dir, path("activity"), auc_threshold=auc_threshold, overwrite=overwrite, regulons=found,
        matrix=out["matrix"], genes=out["genes"])
    out["calls"] = jobs.binarize_job(
        spark, data_dir, path("binarize"), overrides=threshold_overrides,
        method=binarize_method, seed=seed, overwrite=overwrite, scores=out["activity"])
    out["thresholds"] = read("binarize/thresholds")
    return out


def regulon_discovery_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """From an inferred network and a lab's own motif collection to on/off calls.

    Finds regulons by motif enrichment of the network's TF modules in ``custom_rankings``, scores every
    cell for them and calls them on or off: ``(cell_id, regulon, auc, threshold, active)`` for every
    cell and regulon. ``options`` are those of :func:`run_pipeline`.
    """
    folder = out_dir or default_run_dir(spark, "discovery")
    out = run_pipeline(spark, data_dir, folder, **{
        "enrich_motifs": True, "rankings": "custom_rankings", "annotations": "custom_motif_annotations", "seed": 0} | options)
    return (out["activity"].join(out["thresholds"].select("regulon", "threshold"), "regulon")
            .join(out["calls"], ["cell_id", "regulon"]).select("cell_id", "regulon", "auc", "threshold", "active"))
