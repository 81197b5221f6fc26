"""Count-matrix checks and cleaning: integer layers, database gene universe, expressed
genes, per-gene totals, log transform, cell slicing and gene-universe checks.

The matrix stays long and sparse: ``(cell_id, gene_id, cnt)`` with zeros absent, so
every statistic over cells carries the number of cells explicitly.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnet.functions.columns import whole_number

log = logging.getLogger(__name__)


def layer_entries(counts: DataFrame, layer: str | None = "counts",
                  cells: DataFrame | None = None, genes: DataFrame | None = None,
                  drop_zeros: bool = False) -> DataFrame:
    """Stored entries of one layer, identical repeated rows once.

    Rows are hash-partitioned by ``cell_id`` before deduplication, so the same
    partitioning serves later per-cell windows and joins without another shuffle; a
    cell has at most one row per gene, which bounds every partition group.
    ``cells`` / ``genes`` restrict to listed cells / genes by semi-join.
    """
    df = counts
    if layer is not None:
        df = df.filter(F.col("layer") == F.lit(layer))
    if drop_zeros:
        df = df.filter(F.col("cnt") != 0)
    df = df.select("cell_id", "gene_id", "cnt")
    if cells is not None:
        df = df.join(cells.select("cell_id"), "cell_id", "left_semi")
    if genes is not None:
        df = df.join(genes.select("gene_id"), "gene_id", "left_semi")
    return df.repartition("cell_id").dropDuplicates(["cell_id", "gene_id"])


def integer_layers(counts: DataFrame) -> DataFrame:
    """Per layer: whether every stored value is a whole number, and the row count."""
    return counts.groupBy("layer").agg(
        F.coalesce(F.bool_and(whole_number(F.col("cnt"))), F.lit(True)).alias("is_integer"),
        F.count(F.lit(1)).alias("n_rows"))


def choose_layer_frame(layer_check: DataFrame) -> DataFrame:
    """One row ``chosen, reason`` from the per-layer integer check (lazy)."""
    x_int = F.max(F.when(F.col("layer") == "X", F.col("is_integer").cast("int")))
    c_int = F.max(F.when(F.col("layer") == "counts", F.col("is_integer").cast("int")))
    agg = layer_check.agg(x_int.alias("x"), c_int.alias("c"))
    return agg.select(
        F.when(F.col("x") == 1, "X").when(F.col("c") == 1, "counts").otherwise("X")
        .alias("chosen"),
        F.when(F.col("x") == 1, "x_integer").when(F.col("c") == 1, "counts_layer")
        .otherwise("no_integer_layer").alias("reason"))


def choose_layer(counts: DataFrame, require_layers: tuple[str, ...] = ()) -> tuple[str, str]:
    """Decide the layer holding raw integer counts; warn when it is not ``X``.

    Runs the one-pass integer check and brings back one row per layer.
    """
    check = {r["layer"]: r["is_integer"] for r in integer_layers(counts).collect()}
    missing = [name for name in require_layers if name not in check]
    if missing:
        raise ValueError(f"count matrix lacks layer(s) {missing}; layers present: {sorted(check)}")
    if check.get("X"):
        return "X", "x_integer"
    if check.get("counts"):
        warnings.warn("layer X is not integer; using layer 'counts' for raw counts")
        return "counts", "counts_layer"
    warnings.warn("no integer count layer found; keeping layer X")
    return "X", "no_integer_layer"


def common_db_genes(genes: DataFrame, rankings: DataFrame) -> DataFrame:
    """Genes of the matrix present in every ranking database (all genes when there
    are no rankings). One distinct-count aggregate over ``(db, gene)``."""
    n_dbs = rankings.select(F.countDistinct("db")).scalar()
    per_gene = rankings.select("db", "gene_id").distinct().groupBy("gene_id") \
        .agg(F.count(F.lit(1)).alias("n_db"))
    return (genes.select("gene_id").join(per_gene, "gene_id", "left")
            .filter((n_dbs == 0) | (F.col("n_db") == n_dbs)).select("gene_id"))


def gene_totals(entries: DataFrame, genes: DataFrame) -> DataFrame:
    """Per gene of ``genes``: summed count and number of cells with a positive count.
    Genes never stored get 0 / 0. Aggregates map-side before the shuffle."""
    agg = entries.groupBy("gene_id").agg(
        F.sum("cnt").alias("total"),
        F.count(F.when(F.col("cnt") > 0, F.lit(1))).alias("n_cells"))
    return (genes.select("gene_id").join(agg, "gene_id", "left")
            .select("gene_id", F.coalesce("total", F.lit(0.0)).alias("total"),
                    F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells")))


def expressed_genes(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate genes whose total over all stored entries is not zero. Entries are summed before
    the join, so that one row per gene is shuffled for it, not every entry."""
    totals = entries.groupBy("gene_id").agg(F.sum("cnt").alias("total"))
    return totals.filter(F.col("total") != 0).join(candidates.select("gene_id"), "gene_id", "left_semi")


def log1p_values(entries: DataFrame) -> DataFrame:
    """Natural log of one plus each stored count; zero stays zero, so sparsity holds."""
    return entries.select("cell_id", "gene_id", F.log1p("cnt").alias("value"))


def slice_cells(entries: DataFrame, selection: DataFrame) -> DataFrame:
    """Entries of the selected cells; the gene universe is left unchanged."""
    return entries.join(selection.select("cell_id").distinct(), "cell_id", "left_semi")


def gene_universe_diff(subset_genes: DataFrame, full_genes: DataFrame) -> DataFrame:
    """One row comparing two gene lists as sets."""
    a = subset_genes.select("gene_id").distinct().withColumn("in_a", F.lit(True))
    b = full_genes.select("gene_id").distinct().withColumn("in_b", F.lit(True))
    both = a.join(b, "gene_id", "full_outer")
    out = both.agg(
        F.count(F.when(F.col("in_b").isNull(), F.lit(1))).alias("n_only_subset"),
        F.count(F.when(F.col("in_a").isNull(), F.lit(1))).alias("n_only_full"))
    return out.select(((F.col("n_only_subset") == 0) & (F.col("n_only_full") == 0)).alias("same"),
                      "n_only_subset", "n_only_full")


def assert_same_genes(subset_genes: DataFrame, full_genes: DataFrame) -> DataFrame:
    """Fail when the two gene lists differ; else return the row of their comparison."""
    diff = gene_universe_diff(subset_genes, full_genes)
    row = diff.first()
    if not row["same"]:
        raise ValueError(f"gene universes differ: {row['n_only_subset']} genes only in the "
                         f"subset, {row['n_only_full']} only in the full matrix")
    return diff.sparkSession.createDataFrame([row], diff.schema)


def prepared_matrix(counts: DataFrame, genes: DataFrame, rankings: DataFrame, cells: DataFrame, layer: str,
                    store: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned matrix of one layer and its kept-gene list.

    Genes kept: in every ranking database and with a non-zero total over the layer.
    Entries kept: of listed cells and kept genes, non-zero, identical rows once.
    ``store`` writes the gene list and returns it read back. The matrix is then built on the stored
    list; without it, reading the matrix derives the list again from all counts and rankings.
    """
    entries_all = layer_entries(counts, layer)
    kept = expressed_genes(entries_all, common_db_genes(genes, rankings)).select("gene_id")
    if store is not None:
        kept = store(kept)
    matrix = (entries_all.filter(F.col("cnt") != 0)
              .join(cells.select("cell_id"), "cell_id", "left_semi")
              .join(kept, "gene_id", "left_semi")
              .select("cell_id", "gene_id", "cnt"))
    return matrix, kept


def db_gene_counts(rankings: DataFrame) -> DataFrame:
    """Genes, motifs and rows of each ranking database."""
    return rankings.groupBy("db").agg(
        F.countDistinct("gene_id").alias("n_genes"),
        F.countDistinct("motif_id").alias("n_motifs"),
        F.count(F.lit(1)).alias("n_rows"))
