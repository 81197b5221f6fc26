"""Named queries of regulon activity: gene ranks, AUC scores, the complete activity
matrix, and on/off calls from stored activity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnet.operators import activity as A
from regnet.operators import binarization as B
from regnet.operators import matrix as M
from regnet.operators import regulons as R
from regnet.sinks.writers import default_run_dir, materialize
from regnet.sources.tables import Tables


def _entries(t: Tables, layer: str) -> DataFrame:
    return M.layer_entries(t.counts, layer, cells=t.cells, genes=t.genes)


def gene_ranks_in_cell(spark: SparkSession, data_dir: str, layer: str = "counts") -> DataFrame:
    """Full per-cell gene ranking (0-based, highest expression first; ties and zeros
    in gene-id order), one row per cell of cells and gene of genes."""
    t = Tables(spark, data_dir)
    n_genes = t.genes.select("gene_id").distinct().count()
    return A.top_ranks(_entries(t, layer), t.cells, t.genes, n_genes)


def score_cells(spark: SparkSession, data_dir: str, layer: str = "counts",
                auc_threshold: float = 0.05) -> tuple[DataFrame, list[str]]:
    """Positive AUC scores of every cell and regulon, and the list of regulon names."""
    t = Tables(spark, data_dir)
    n_genes = t.genes.select("gene_id").distinct().count()
    cutoff = A.rank_cutoff(n_genes, auc_threshold)
    signatures = R.regulon_signatures(R.flatten_regulons(t.regulons))
    names = [r["regulon"] for r in signatures.select("regulon").distinct().collect()]
    sets = A.signature_sets(signatures, t.genes)
    ranks = A.top_ranks(_entries(t, layer), t.cells, t.genes, max(cutoff, 0), packed=True)
    return A.aucell(ranks, sets, cutoff), names


def aucell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and regulon, the recovery-curve AUC; only positive scores."""
    return score_cells(spark, data_dir)[0]


def activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of cells by every regulon, 0 where a cell has no positive score."""
    scores, names = score_cells(spark, data_dir)
    return A.complete_matrix(Tables(spark, data_dir).cells, names, scores)


def active_cells_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from raw counts, thresholded per regulon by mean + 2 population sd. The
    scores feed both the thresholds and the calls, so they are written once instead
    of being computed from the counts twice."""
    matrix = materialize(activity_matrix(spark, data_dir), default_run_dir(spark, "activity-matrix"))
    return B.binarize(matrix, B.unimodal_thresholds(matrix)).select(
        "cell_id", "regulon", "auc", "threshold", "active")


def auc_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct activity values and their cell counts per regulon."""
    return B.value_histogram(Tables(spark, data_dir).auc_scores)


def auc_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical CDF of activity values per regulon."""
    return B.ecdf(B.value_histogram(Tables(spark, data_dir).auc_scores))


def unimodal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean + 2 population sd of each regulon's stored activity scores."""
    return B.unimodal_thresholds(Tables(spark, data_dir).auc_scores)


def apply_threshold_overrides(spark: SparkSession, data_dir: str,
                              overrides: dict[str, float] | None = None) -> DataFrame:
    """Derived thresholds with user overrides applied."""
    return B.apply_overrides(unimodal_thresholds(spark, data_dir), overrides)


def binarize_with_thresholds(spark: SparkSession, data_dir: str,
                             overrides: dict[str, float] | None = None) -> DataFrame:
    """On/off call per stored score: on when auc is above the regulon's threshold."""
    scores = Tables(spark, data_dir).auc_scores
    thresholds = B.apply_overrides(B.unimodal_thresholds(scores), overrides)
    return B.binarize(scores, thresholds).select("cell_id", "regulon", "active")


def regulon_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regulon: scored cells and cells called on under mean + 2 sd."""
    scores = Tables(spark, data_dir).auc_scores
    return B.activity_share(B.binarize(scores, B.unimodal_thresholds(scores)))


def regulon_on_fraction_by_cell_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cells called on per regulon and annotated cell type (stored scores,
    mean + 2 sd thresholds): which cell populations a regulon marks. Scored cells that the
    study does not list are left out."""
    t = Tables(spark, data_dir)
    scores = t.auc_scores
    calls = B.binarize(scores, B.unimodal_thresholds(scores))
    typed = calls.join(t.cells.select("cell_id", "cell_type"), "cell_id")
    return typed.groupBy("regulon", "cell_type").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("active").cast("long").alias("n_active"),
        F.avg("active").alias("on_fraction"))


def adaptive_thresholds(spark: SparkSession, data_dir: str, method: str = "hdt",
                        seed: int = 0) -> DataFrame:
    """Per regulon of the stored scores: the on/off threshold chosen by the shape of its
    activity distribution (density trough between the two modes when the dip test finds
    it bimodal, mean + 2 sd otherwise), with the test's dip and p-value."""
    return B.derive_thresholds(Tables(spark, data_dir).auc_scores, method=method, seed=seed)


def adaptive_thresholds_bic(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """As :func:`adaptive_thresholds`, deciding bimodality by comparing the BIC of one-
    and two-component Gaussian mixtures instead of the dip test."""
    return adaptive_thresholds(spark, data_dir, method="bic", seed=seed)


def binarize_adaptive(spark: SparkSession, data_dir: str, method: str = "hdt",
                      overrides: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """On/off call of every stored score under adaptive thresholds (user overrides win)."""
    scores = Tables(spark, data_dir).auc_scores
    derived = B.derive_thresholds(scores, method=method, seed=seed)
    thresholds = B.apply_overrides(derived.select("regulon", "threshold"), overrides)
    return B.binarize(scores, thresholds).select("cell_id", "regulon", "auc", "threshold",
                                                 "active")


def regulon_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How specific each regulon's activity is to each annotated cell type: one minus the root of
    the Jensen-Shannon divergence (base 2) between the regulon's share of activity by cell and an
    even spread over the type's cells. Scores of cells without a type are left out."""
    t = Tables(spark, data_dir)
    typed = t.auc_scores.join(t.cells.filter("cell_type is not null").select("cell_id", "cell_type"), "cell_id")
    return A.specificity(typed, "cell_type")
