"""Jobs: analysis steps that write their outputs to a run folder.

Each job reads the study tables from ``data_dir``, writes every output of the step under
``out_dir`` (a fresh folder when none is given) and returns the main result read back from disk. A
step with complete outputs is skipped unless ``overwrite`` is set; complete outputs of other options
or of tables written anew since are an error (see :func:`regnet.sinks.writers.run_step`).

Typical order: prepare the matrix -> subsample cells -> (network inference on the subset)
-> regulon tables -> score all cells -> on/off calls.
"""

from __future__ import annotations

import logging
import posixpath
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnet.operators import activity as A
from regnet.operators import binarization as B
from regnet.operators import embedding as E
from regnet.operators import matrix as M
from regnet.operators import network as N
from regnet.operators import regulons as R
from regnet.operators import sampling as SS
from regnet.operators.harmony import harmonize
from regnet.operators.ordering import with_global_position
from regnet.plans import embedding_reports, regulon_reports, sampling_reports
from regnet.sinks.writers import (
    default_run_dir,
    dense_rows,
    files_digest,
    materialize,
    run_step,
    write_json_record,
    write_lines,
    write_tsv,
    write_wide_text,
)
from regnet.sources.tables import Tables
from regnet.sources.text import read_wide_text

log = logging.getLogger(__name__)


def tables_digest(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Digest of study tables; a missing table is an error here, before anything is written."""
    return files_digest(spark, [posixpath.join(data_dir, f"{name}.parquet") for name in names])


def _given(df: DataFrame | None) -> str | None:
    """Digest of the files behind a DataFrame that takes a study table's place."""
    if df is None:
        return None
    folders = sorted({posixpath.dirname(f) for f in df.inputFiles()})
    return files_digest(df.sparkSession, folders) if folders else "no files"


class Folder:
    """Paths of a step's outputs, and the tables read back from them."""

    def __init__(self, spark: SparkSession, out_dir: str | None, name: str):
        self.spark, self.root = spark, out_dir or default_run_dir(spark, name)

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self / name)


def prepare_expression_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  overwrite: bool = False, rankings: str = "rankings",
                                  matrix_dir: str | None = None) -> DataFrame:
    """Choose the integer layer, keep the genes that are expressed and in every database of the
    ``rankings`` table, write the cleaned matrix (``matrix/``, or ``matrix_dir`` when a job has its own
    place for it) and its kept-gene list (``genes/``)."""
    out = Folder(spark, out_dir, "prepare")
    target = matrix_dir or out / "matrix"
    options = {"tables": tables_digest(spark, data_dir, "counts", "genes", "cells", rankings)}
    if matrix_dir:
        options["matrix_dir"] = matrix_dir

    def write() -> None:
        t = Tables(spark, data_dir)
        layer, reason = M.choose_layer(t.counts, require_layers=("X", "counts"))
        log.info("using layer %s (%s)", layer, reason)
        matrix, _ = M.prepared_matrix(t.counts, t.genes, getattr(t, rankings), t.cells, layer,
                                      store=lambda kept: materialize(kept, out / "genes", overwrite=True))
        materialize(matrix, target, overwrite=True)

    run_step(spark, out.root, options, write, overwrite)
    return spark.read.parquet(target)


def _write_full_matrix(out: Folder, data_dir: str, overwrite: bool = False) -> tuple[DataFrame, DataFrame]:
    """The cleaned matrix of all cells, written straight to ``full_matrix/``, and its kept genes."""
    matrix = prepare_expression_matrix_job(out.spark, data_dir, out / "prepared", overwrite,
                                           matrix_dir=out / "full_matrix")
    return matrix, out.read("prepared/genes")


def _write_subset(out: Folder, full: DataFrame, genes: DataFrame, selection: DataFrame) -> DataFrame:
    """The subset of the full matrix, and the gene lists that the two carry. Returns the comparison of
    the written lists; fails when they differ."""
    carried = materialize(genes, out / "full_genes", overwrite=True)
    materialize(M.slice_cells(full, selection), out / "subset_matrix", overwrite=True)
    materialize(carried, out / "genes", overwrite=True)
    return compare_carried_genes(out.spark, out.root)


def same_gene_universe_job(spark: SparkSession, data_dir: str, selection: DataFrame,
                           out_dir: str | None = None) -> DataFrame:
    """Write the prepared matrix of all cells and that of the selected ones, and compare the gene
    lists that the two carry. Scoring must see exactly the genes that network inference saw, so
    different lists are an error."""
    out = Folder(spark, out_dir, "same-genes")
    return _write_subset(out, *_write_full_matrix(out, data_dir), selection)


def compare_carried_genes(spark: SparkSession, folder: str) -> DataFrame:
    """``same, n_only_subset, n_only_full`` of a folder with a full and a subset matrix; an error
    when their gene lists differ."""
    out = Folder(spark, folder, "")
    return M.assert_same_genes(out.read("genes"), out.read("full_genes"))


def subset_and_full_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               fraction: float = 0.1, seed: int = 42, overwrite: bool = False) -> DataFrame:
    """Two matrices with one gene universe: a stratified cell subset for the network steps and all
    cells for scoring. Returns the full matrix with ``in_subset`` marking the subset's cells."""
    out = Folder(spark, out_dir, "two-matrices")

    def write() -> None:
        matrix, genes = _write_full_matrix(out, data_dir, overwrite)
        selection = materialize(sampling_reports.stratified_cell_sample(spark, data_dir, fraction=fraction, seed=seed),
                                out / "selection", overwrite=True)
        _write_subset(out, matrix, genes, selection)

    run_step(spark, out.root, {"tables": tables_digest(spark, data_dir, "counts", "genes", "cells", "rankings"),
                               "fraction": fraction, "seed": seed}, write, overwrite)
    selected = out.read("selection").select("cell_id", F.lit(True).alias("in_subset"))
    return out.read("full_matrix").join(selected, "cell_id", "left").select(
        "cell_id", "gene_id", "cnt", F.coalesce("in_subset", F.lit(False)).alias("in_subset"))


def _write_selection(out: Folder, selection: DataFrame) -> None:
    """Selected barcodes, one a line, in the order of the matrix."""
    write_lines(SS.selection_positions(selection).orderBy("position"), "cell_id", out / "barcodes")


def subsample_cells_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        method: str = "stratified", n: int | None = None,
                        fraction: float | None = 0.1, seed: int = 42,
                        annotation: str = "cell_type", min_per_group: int = 50,
                        embedding_key: str | None = "X_pca_custom",
                        overwrite: bool = False, rankings: str = "rankings") -> DataFrame:
    """Select cells and write the selection (``selection/`` table and ``barcodes/`` one
    per line in matrix order), its metadata (``metadata/`` JSON) and the subset matrix
    (``subset_matrix/``, same gene universe as the full matrix). ``method`` is
    ``random``, ``stratified`` or ``geosketch`` (over the stored embedding under
    ``embedding_key``, else principal components)."""
    out = Folder(spark, out_dir, "subsample")

    def write() -> None:
        t = Tables(spark, data_dir)
        cells = t.cells
        total = cells.count()
        size = SS.target_size(total, fraction) if n is None and fraction is not None else n
        embedding, about = None, {}
        if method == "geosketch":
            embedding, about = embedding_reports.embedding_vectors(spark, data_dir, embedding_key)
        selection = materialize(SS.select_cells(cells, method, size, seed, annotation, min_per_group,
                                                embedding=embedding), out / "selection", overwrite=True)
        _write_selection(out, selection)
        layer, _ = M.choose_layer(t.counts)
        matrix, kept = M.prepared_matrix(t.counts, t.genes, getattr(t, rankings), t.cells, layer)
        kept = materialize(kept, out / "genes", overwrite=True)
        report = SS.group_report(SS.group_sizes(cells, annotation) if method == "stratified"
                                 else cells.groupBy(F.lit(None).cast("string").alias("group"))
                                 .agg(F.count(F.lit(1)).alias("n")), selection, min_per_group)
        short = [r["group"] for r in report.filter("short").collect()]
        if short:
            log.warning("groups below the floor of %d cells: %s", min_per_group, short)
        meta = SS.metadata_row(report, method, size if size is not None else total, seed, cells, kept,
                               annotation if method == "stratified" else None)
        write_json_record(meta.select("*", *[F.lit(v).alias(k) for k, v in about.items()]), out / "metadata")
        materialize(M.slice_cells(matrix, selection), out / "subset_matrix", overwrite=True)

    run_step(spark, out.root, {
        "tables": tables_digest(spark, data_dir, "counts", "genes", "cells", rankings), "method": method, "n": n,
        "fraction": fraction, "seed": seed, "annotation": annotation, "min_per_group": min_per_group,
        "embedding_key": embedding_key}, write, overwrite)
    return out.read("selection")


def batch_free_components(spark: SparkSession, t: Tables, matrix: DataFrame, genes: DataFrame,
                          key: str | None, batch: str | None, seed: int) -> tuple[DataFrame, dict]:
    """``(cell_id, vec)`` for geometric sampling, and a record of what it is.

    The first that applies: vectors stored under ``key``; principal components of the matrix,
    corrected for the ``batch`` column of cells; plain components.
    """
    if batch is not None and batch not in t.cells.columns:
        raise ValueError(f"cells have no column {batch!r}; available columns: {t.cells.columns}")
    about = {"embedding_source": "stored" if key else "pca", "embedding_key": key,
             "correction": None, "batch_column": None}
    if key:
        if batch:
            warnings.warn(f"embedding {key!r} is used as stored; correction for {batch!r} does not apply")
        stored, _ = E.stored_embedding(t.cell_embedding, t.cells, key)
        return stored.join(matrix.select("cell_id").distinct(), "cell_id", "left_semi").select("cell_id", "vec"), about
    vectors = E.component_vectors(E.pca_scores(matrix, genes, seed=seed))
    if batch is None:
        return vectors, about
    points = vectors.join(t.cells.select("cell_id", F.col(batch).cast("string").alias("batch")), "cell_id")
    about |= {"correction": "soft clustering", "batch_column": batch}
    if points.select("batch").distinct().count() > 1:
        vectors = harmonize(points.select("cell_id", "batch", "vec"), seed=seed).select("cell_id", "vec")
    return vectors, about


def geometric_subsample_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            key: str | None = None, batch: str | None = "batch", fraction: float = 0.1,
                            seed: int = 42, overwrite: bool = False) -> DataFrame:
    """Choose cells that cover a batch-corrected embedding evenly, for network inference.

    Writes the embedding with the choice (``embedding/``), ``metadata/``, the selected ``barcodes/``
    in matrix order, and the subset and full matrices with the same genes. Only cells with counts
    in the cleaned matrix take part.
    """
    out = Folder(spark, out_dir, "geometric-subsample")

    def write() -> None:
        t = Tables(spark, data_dir)
        matrix, genes = _write_full_matrix(out, data_dir, overwrite)
        vectors, about = batch_free_components(spark, t, matrix, genes, key, batch, seed)
        vectors = materialize(vectors, out / "vectors", overwrite=True)
        total = vectors.count()
        size = SS.target_size(total, fraction)
        dims = vectors.agg(F.max(F.size("vec"))).first()[0] or 0
        if not 5 <= dims <= 100:
            warnings.warn(f"the embedding has {dims} dimensions (expected 5..100)")
        cells = t.cells.join(vectors.select("cell_id"), "cell_id", "left_semi")
        selection = SS.select_cells(cells, "geosketch", size, seed, embedding=vectors)
        chosen = materialize(
            t.cells.select("cell_id", "cell_idx").join(vectors, "cell_id")
            .join(selection.select("cell_id", F.lit(True).alias("selected")), "cell_id", "left")
            .select("cell_id", "cell_idx", "vec", F.coalesce("selected", F.lit(False)).alias("selected")),
            out / "embedding", overwrite=True).filter("selected")
        _write_selection(out, chosen)
        record = {"method": "geosketch", "target_n": size, "actual_n": chosen.count(), "seed": seed,
                  "total_cells": total, "total_genes": genes.count(), "embedding_dims": dims} | about
        write_json_record(spark.range(1).select(*[F.lit(v).alias(k) for k, v in record.items()]), out / "metadata")
        _write_subset(out, matrix, genes, chosen)

    run_step(spark, out.root, {
        "tables": tables_digest(spark, data_dir, "counts", "genes", "cells", "rankings", *["cell_embedding"] * bool(key)),
        "key": key, "batch": batch, "fraction": fraction, "seed": seed}, write, overwrite)
    return out.read("embedding")


def expression_matrix_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 fraction: float = 0.1, seed: int = 42, overwrite: bool = False) -> DataFrame:
    """Write the cleaned matrix as wide cells-by-genes text for tools outside Spark: all cells
    (``full.tsv/``) and a stratified subset (``subset.tsv/``), cells in matrix order, genes by
    position. Returns the rows of the full text: ``position, cell_id, in_subset, cnts``."""
    out = Folder(spark, out_dir, "wide-export")
    options = {"tables": tables_digest(spark, data_dir, "counts", "genes", "cells", "rankings"),
               "fraction": fraction, "seed": seed}

    def write_rows() -> None:
        t = Tables(spark, data_dir)
        matrix = prepare_expression_matrix_job(spark, data_dir, out / "prepared", overwrite)
        kept = t.genes.join(spark.read.parquet(out / "prepared/genes"), "gene_id", "left_semi")
        places = materialize(with_global_position(kept.select("gene_id", "gene_idx"), [F.col("gene_idx"), F.col("gene_id")],
                                                  "place"), out / "columns", overwrite=True)
        selected = sampling_reports.stratified_cell_sample(spark, data_dir, fraction=fraction, seed=seed) \
            .select("cell_id", F.lit(True).alias("in_subset"))
        cells = with_global_position(t.cells.select("cell_id", "cell_idx"), [F.col("cell_idx"), F.col("cell_id")]) \
            .join(selected, "cell_id", "left") \
            .select("position", "cell_id", F.coalesce("in_subset", F.lit(False)).alias("in_subset"))
        materialize(dense_rows(matrix, cells, places), out / "rows", overwrite=True, values_per_row=places.count())

    def text(name: str, rows: DataFrame) -> list[str]:
        run_step(spark, out / name, options, lambda: write_wide_text(rows, names, out / f"{name}/text"), overwrite)
        return read_wide_text(spark, out / f"{name}/text")[0]

    run_step(spark, out / "matrix", options, write_rows, overwrite)
    names = [r["gene_id"] for r in out.read("columns").orderBy("place").collect()]
    rows = out.read("rows")
    if text("full.tsv", rows) != text("subset.tsv", rows.filter("in_subset")):
        raise ValueError(f"the matrices under {out.root} have different genes")
    return rows


def regulon_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       overwrite: bool = False, regulons: DataFrame | None = None,
                       **filter_args) -> DataFrame:
    """Write the four regulon tables (flat, filtered, dedup, filtered_dedup) as
    tab-separated text and Parquet, log their row and TF counts, return them stacked.
    ``regulons`` (regulon-table layout) replaces the study's stored regulons; ``filter_args`` are the
    limits of :func:`regnet.operators.regulons.filter_regulons`."""
    out = Folder(spark, out_dir, "regulon-tables")
    names = ["flat", "filtered", "dedup", "filtered_dedup"]

    def write() -> None:
        regs = regulons if regulons is not None else Tables(spark, data_dir).regulons
        flat = materialize(R.flatten_regulons(regs), out / "flat", overwrite=True)
        filtered = materialize(R.filter_regulons(flat, **filter_args), out / "filtered", overwrite=True)
        materialize(R.deduplicate_regulons(flat), out / "dedup", overwrite=True)
        materialize(R.deduplicate_regulons(filtered), out / "filtered_dedup", overwrite=True)
        for name in names:
            table = out.read(name)
            write_tsv(R.sorted_for_output(table) if "dedup" in name else table, out / f"{name}_tsv")

    source = _given(regulons) or tables_digest(spark, data_dir, "regulons")
    run_step(spark, out.root, {"regulons": source} | filter_args, write, overwrite)
    stacked = R.union_tables({name: out.read(name) for name in names})
    for r in R.table_summary(stacked).collect():
        log.info("regulon table %s: %d rows, %d TFs", r["table"], r["n_rows"], r["n_tfs"])
    return stacked


def score_regulon_activity_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               layer: str = "counts", auc_threshold: float = 0.05,
                               overwrite: bool = False, regulons: DataFrame | None = None,
                               matrix: DataFrame | None = None, genes: DataFrame | None = None) -> DataFrame:
    """Score every cell of the full matrix (never the subsample) for every regulon and
    write the complete long activity table (``activity/``). ``regulons`` (regulon-table
    layout) replaces the study's stored regulons; a cleaned ``matrix`` with its kept ``genes``
    replaces the counts of ``layer`` and the gene table."""
    out = Folder(spark, out_dir, "activity")

    def write() -> None:
        t = Tables(spark, data_dir)
        universe = t.genes if genes is None else genes
        cutoff = A.rank_cutoff(universe.select("gene_id").distinct().count(), auc_threshold)
        regs = regulons if regulons is not None else t.regulons
        signatures = R.regulon_signatures(R.flatten_regulons(regs))
        names = [r["regulon"] for r in signatures.select("regulon").distinct().collect()]
        entries = M.layer_entries(t.counts, layer, cells=t.cells, genes=t.genes) if matrix is None else matrix
        ranks = A.top_ranks(entries, t.cells, universe, max(cutoff, 0), packed=True)
        scores = A.aucell(ranks, A.signature_sets(signatures, universe), cutoff)
        materialize(A.complete_matrix(t.cells, names, scores), out / "activity", overwrite=True)

    run_step(spark, out.root, {
        "tables": tables_digest(spark, data_dir, "counts", "genes", "cells", *["regulons"] * (regulons is None)),
        "regulons": _given(regulons), "matrix": _given(matrix), "layer": layer, "auc_threshold": auc_threshold},
        write, overwrite)
    return out.read("activity")


def binarize_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 overrides: dict[str, float] | None = None, method: str | None = "hdt",
                 seed: int = 0, overwrite: bool = False,
                 scores: DataFrame | None = None) -> DataFrame:
    """On/off calls of stored activity scores (``calls/``) and the thresholds used
    (``thresholds/``). ``method`` picks adaptive thresholds by dip test (``hdt``) or
    mixture BIC (``bic``); ``None`` uses mean + 2 sd for every regulon."""
    out = Folder(spark, out_dir, "binarize")

    def write() -> None:
        values = Tables(spark, data_dir).auc_scores if scores is None else scores
        derived = (B.unimodal_thresholds(values) if method is None
                   else B.derive_thresholds(values, method=method, seed=seed).select("regulon", "threshold"))
        thresholds = materialize(B.apply_overrides(derived, overrides), out / "thresholds", overwrite=True)
        materialize(B.binarize(values, thresholds).select("cell_id", "regulon", "active"), out / "calls", overwrite=True)

    source = _given(scores) or tables_digest(spark, data_dir, "auc_scores")
    run_step(spark, out.root, {"scores": source, "overrides": overrides, "method": method, "seed": seed},
             write, overwrite)
    return out.read("calls")


def edge_list_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  percentile: float | None = None, overwrite: bool = False) -> DataFrame:
    """Publish the adjacency list of listed TFs, tab-separated with header
    ``TF, target, importance``, in importance order (``adjacencies/``); with
    ``percentile`` set, only edges over that |importance| percentile. Returns the rows with their
    ``position``."""
    out = Folder(spark, out_dir, "edges")

    def write() -> None:
        t = Tables(spark, data_dir)
        edges = t.edges if percentile is None else N.percentile_cut(t.edges, percentile)
        ranked = materialize(N.ranked_edge_list(edges, t.tfs), out / "ranked", overwrite=True)
        write_tsv(ranked.orderBy("position").select("tf", "target", "importance"), out / "adjacencies",
                  header=["TF", "target", "importance"])

    run_step(spark, out.root, {"tables": tables_digest(spark, data_dir, "edges", "tfs"), "percentile": percentile},
             write, overwrite)
    return out.read("ranked")


def diffusion_edge_list_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            percentile: float = 50.0, overwrite: bool = False) -> DataFrame:
    """The published list of a raw signed edge list: edges over the weight percentile, listed TFs."""
    return edge_list_job(spark, data_dir, out_dir, percentile, overwrite).drop("position")


def deduplicated_regulons_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              overwrite: bool = False) -> DataFrame:
    """One row per TF and target, written as text sorted by both (``regulons/``)."""
    out = Folder(spark, out_dir, "deduplicated-regulons")

    def write() -> None:
        rows = materialize(regulon_reports.deduplicate_regulons(spark, data_dir), out / "rows", overwrite=True)
        write_tsv(R.sorted_for_output(rows), out / "regulons")

    run_step(spark, out.root, {"tables": tables_digest(spark, data_dir, "regulons")}, write, overwrite)
    return out.read("rows")


def selection_barcodes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           fraction: float = 0.1, seed: int = 42, overwrite: bool = False) -> DataFrame:
    """Barcodes of a random subsample, one a line in matrix order (``barcodes/``)."""
    out = Folder(spark, out_dir, "barcodes")

    def write() -> None:
        rows = materialize(sampling_reports.selection_barcodes(spark, data_dir, fraction, seed), out / "rows", overwrite=True)
        write_lines(rows.orderBy("position"), "cell_id", out / "barcodes")

    run_step(spark, out.root, {"tables": tables_digest(spark, data_dir, "cells"), "fraction": fraction, "seed": seed},
             write, overwrite)
    return out.read("rows")


def subsample_metadata_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """The summary of a stratified subsampling run, written as one JSON object (``metadata/``)."""
    out = Folder(spark, out_dir, "subsample-metadata")

    def write() -> None:
        row = materialize(sampling_reports.subsample_metadata(spark, data_dir), out / "row", overwrite=True)
        write_json_record(row, out / "metadata")

    run_step(spark, out.root, {"tables": tables_digest(spark, data_dir, "cells", "genes", "counts", "rankings")},
             write, overwrite)
    return out.read("row")


def stored_embedding_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         key: str = "X_pca_custom", overwrite: bool = False) -> DataFrame:
    """The vectors stored under ``key`` (``vectors/``), with source, key and length on record
    (``metadata/``)."""
    out = Folder(spark, out_dir, "embedding")

    def write() -> None:
        t = Tables(spark, data_dir)
        vectors, about = E.stored_embedding(t.cell_embedding, t.cells, key)
        materialize(vectors, out / "vectors", overwrite=True)
        write_json_record(spark.range(1).select(*[F.lit(v).alias(k) for k, v in about.items()]), out / "metadata")

    run_step(spark, out.root, {"tables": tables_digest(spark, data_dir, "cells", "cell_embedding"), "key": key}, write, overwrite)
    return out.read("vectors")
