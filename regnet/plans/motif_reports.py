"""Named queries of motif enrichment for TF modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regnet.operators import motifs as MO
from regnet.operators import network as N
from regnet.plans.edge_reports import tf_modules
from regnet.session import ensure_checkpoint_dir
from regnet.sources.tables import Tables


def motif_module_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery AUC of every module in every motif ranking, zeros included."""
    return MO.module_auc(tf_modules(spark, data_dir), Tables(spark, data_dir).rankings)


def motif_nes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised enrichment score of each motif for each module and database."""
    return MO.motif_nes(motif_module_auc(spark, data_dir))


def usable_motif_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motif-TF annotations passing the q-value and identity cut, best row per pair."""
    return MO.usable_annotations(Tables(spark, data_dir).motif_annotations)


def enriched_regulons(spark: SparkSession, data_dir: str, nes_threshold: float = 3.0,
                      rank_threshold: int = 5000) -> DataFrame:
    """Regulons from motif enrichment of the TF modules: per module and enriched motif
    annotated to its TF, the leading-edge targets, in the regulon-table text layout."""
    t = Tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    modules = tf_modules(spark, data_dir).checkpoint(eager=True)
    return MO.regulons_from_enrichment(
        modules, N.clean_edges(t.edges), t.rankings, t.motif_annotations,
        nes_threshold=nes_threshold, rank_threshold=rank_threshold)


def motif_leading_edges(spark: SparkSession, data_dir: str, nes_threshold: float = 3.0,
                        rank_threshold: int = 5000) -> DataFrame:
    """Per module and enriched motif: the rank where its recovery curve exceeds the
    background (mean + 2 sd over all motifs) the most, and the module genes up to it."""
    ensure_checkpoint_dir(spark)
    modules = tf_modules(spark, data_dir).checkpoint(eager=True)
    return MO.motif_leading_edges(modules, Tables(spark, data_dir).rankings,
                                  nes_threshold=nes_threshold, rank_threshold=rank_threshold)
