"""Explicit schemas of every table the library reads or writes.

Inputs are read with these schemas instead of inference so that a file with a
missing or mistyped column fails at the scan, before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CELLS = T.StructType([
    T.StructField("cell_id", T.StringType()),
    T.StructField("cell_idx", T.LongType()),
    T.StructField("sample_id", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("cell_type", T.StringType()),
])

GENES = T.StructType([
    T.StructField("gene_id", T.StringType()),
    T.StructField("gene_idx", T.LongType()),
    T.StructField("feature_type", T.StringType()),
    T.StructField("chrom", T.StringType()),
])

COUNTS = T.StructType([
    T.StructField("cell_id", T.StringType()),
    T.StructField("gene_id", T.StringType()),
    T.StructField("cnt", T.DoubleType()),
    T.StructField("layer", T.StringType()),
    T.StructField("sample_id", T.StringType()),
])

TFS = T.StructType([T.StructField("tf", T.StringType())])

MOTIF_ANNOTATIONS = T.StructType([
    T.StructField("motif_id", T.StringType()),
    T.StructField("tf", T.StringType()),
    T.StructField("motif_similarity_qvalue", T.DoubleType()),
    T.StructField("orthologous_identity", T.DoubleType()),
    T.StructField("annotation", T.StringType()),
])

RANKINGS = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("motif_id", T.StringType()),
    T.StructField("gene_id", T.StringType()),
    T.StructField("rnk", T.IntegerType()),
])

EDGES = T.StructType([
    T.StructField("tf", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

REGULONS_RAW = T.StructType([
    T.StructField("tf", T.StringType()),
    T.StructField("motif_id", T.StringType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("nes", T.DoubleType()),
    T.StructField("motif_similarity_qvalue", T.DoubleType()),
    T.StructField("orthologous_identity", T.DoubleType()),
    T.StructField("annotation", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("target_genes", T.StringType()),
    T.StructField("rank_at_max", T.IntegerType()),
])

AUC_SCORES = T.StructType([
    T.StructField("cell_id", T.StringType()),
    T.StructField("regulon", T.StringType()),
    T.StructField("auc", T.DoubleType()),
])

CELL_EMBEDDING = T.StructType([
    T.StructField("cell_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
])

TABLES = {
    "cells": CELLS,
    "genes": GENES,
    "counts": COUNTS,
    "tfs": TFS,
    "motif_annotations": MOTIF_ANNOTATIONS,
    "rankings": RANKINGS,
    "custom_motif_annotations": MOTIF_ANNOTATIONS,
    "custom_rankings": RANKINGS,
    "edges": EDGES,
    "regulons": REGULONS_RAW,
    "auc_scores": AUC_SCORES,
    "cell_embedding": CELL_EMBEDDING,
}

# Columns of a flat regulon table, one row per TF, motif and target gene.
FLAT_REGULON_COLUMNS = [
    "tf", "motif_id", "auc", "nes", "motif_similarity_qvalue", "orthologous_identity",
    "annotation", "context", "rank_at_max", "n_targets", "target", "weight",
]


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail fast, listing what is available, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(
            f"{what}: missing column(s) {missing}; available columns: {sorted(df.columns)}")
