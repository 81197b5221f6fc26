"""Named queries over the count matrix, gene table and ranking databases."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnet.operators import matrix as M
from regnet.sources.tables import Tables


def integer_counts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer: whether all stored values are whole numbers, and the row count."""
    return M.integer_layers(Tables(spark, data_dir).counts)


def choose_count_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row naming the layer with raw integer counts and why it was chosen; a warning is
    given when that is not layer X, or X only for want of any integer layer."""
    choice = M.choose_layer_frame(M.integer_layers(Tables(spark, data_dir).counts))
    row = choice.first()
    if row["reason"] != "x_integer":
        warnings.warn(f"using layer {row['chosen']!r} for raw counts: {row['reason']}")
    return choice


def common_db_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix genes present in every motif ranking database."""
    t = Tables(spark, data_dir)
    return M.common_db_genes(t.genes, t.rankings)


def drop_unexpressed_genes(spark: SparkSession, data_dir: str, layer: str = "counts") -> DataFrame:
    """Common database genes whose total count over all cells is not zero."""
    t = Tables(spark, data_dir)
    return M.expressed_genes(M.layer_entries(t.counts, layer),
                             M.common_db_genes(t.genes, t.rankings))


def log1p_counts(spark: SparkSession, data_dir: str, layer: str = "counts") -> DataFrame:
    """ln(1 + cnt) of every stored entry, explicit zeros kept."""
    return M.log1p_values(M.layer_entries(Tables(spark, data_dir).counts, layer))


def gene_totals(spark: SparkSession, data_dir: str, layer: str = "counts") -> DataFrame:
    """Total count and number of expressing cells per gene of the gene table."""
    t = Tables(spark, data_dir)
    return M.gene_totals(M.layer_entries(t.counts, layer, genes=t.genes), t.genes)


def matrix_totals(spark: SparkSession, data_dir: str, layer: str = "counts") -> DataFrame:
    """Cells and genes before and after gene filtering, and stored non-zero entries."""
    t = Tables(spark, data_dir)
    entries = M.layer_entries(t.counts, layer)
    kept = M.expressed_genes(entries, M.common_db_genes(t.genes, t.rankings))
    kept_entries = (entries.filter(F.col("cnt") != 0)
                    .join(t.cells.select("cell_id"), "cell_id", "left_semi")
                    .join(kept.select("gene_id"), "gene_id", "left_semi"))
    return spark.range(1).select(
        t.cells.select(F.count(F.lit(1))).scalar().alias("n_cells"),
        t.genes.select(F.count(F.lit(1))).scalar().alias("n_genes"),
        kept.select(F.count(F.lit(1))).scalar().alias("n_genes_kept"),
        kept_entries.select(F.count(F.lit(1))).scalar().alias("n_entries"))


def db_gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes, motifs and rows of each ranking database."""
    return M.db_gene_counts(Tables(spark, data_dir).rankings)


def prepare_expression_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned matrix: integer layer, listed cells, common expressed genes, no zeros."""
    t = Tables(spark, data_dir)
    layer, _ = M.choose_layer(t.counts)
    matrix, _ = M.prepared_matrix(t.counts, t.genes, t.rankings, t.cells, layer)
    return matrix


def slice_cells(spark: SparkSession, data_dir: str, selection: DataFrame,
                layer: str = "counts") -> DataFrame:
    """Entries of the selected cells (``selection`` has a ``cell_id`` column)."""
    return M.slice_cells(M.layer_entries(Tables(spark, data_dir).counts, layer), selection)
