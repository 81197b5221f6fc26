"""Regulon tables: flatten the nested enrichment output, filter, deduplicate, and
derive the gene signatures used for activity scoring.

Plan shape: scan -> project (list-text parse) -> generate (one row per target) ->
filter -> aggregate. Deduplication is an aggregate with map-side combine rather than a
sort-based window, so a TF that appears under many motifs costs one partial row per
task and (tf, target) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnet.functions.columns import direct_annotation, nan_safe_at_least, parse_target_list
from regnet.schemas import FLAT_REGULON_COLUMNS, require_columns

REGULON_ATTRIBUTES = ["tf", "motif_id", "auc", "nes", "motif_similarity_qvalue",
                      "orthologous_identity", "annotation", "context", "rank_at_max"]


def flatten_regulons(regulons: DataFrame) -> DataFrame:
    """One row per TF, motif and target, regulon attributes repeated on every row.

    ``n_targets`` is the length of the regulon's list (carried, never recounted) and an
    empty list yields no row. Context stays text; NaN and null scores are kept.
    """
    require_columns(regulons, REGULON_ATTRIBUTES + ["target_genes"], "regulons")
    parsed = regulons.select(*REGULON_ATTRIBUTES,
                             parse_target_list(F.col("target_genes")).alias("pairs"))
    # explode_outer + null filter instead of explode: the plain generator makes Catalyst
    # infer a `size(pairs) > 0` filter that would evaluate the regex parse twice.
    exploded = parsed.select(
        *REGULON_ATTRIBUTES,
        F.size("pairs").cast("int").alias("n_targets"),
        F.explode_outer("pairs").alias("pair"),
    ).filter(F.col("pair").isNotNull())
    return exploded.select(*REGULON_ATTRIBUTES, "n_targets",
                           F.col("pair.target").alias("target"),
                           F.col("pair.weight").alias("weight")).select(*FLAT_REGULON_COLUMNS)


def filter_regulons(flat: DataFrame, min_nes: float | None = 3.0,
                    require_activating: bool = True,
                    require_direct_annotation: bool = True,
                    min_targets: int = 10) -> DataFrame:
    """Quality filters of flat regulon rows, each switchable.

    * ``min_nes``: keep ``nes >= min_nes``; NaN and null fail. ``None`` switches it off.
    * ``require_activating``: context text contains ``activating`` (null fails).
    * ``require_direct_annotation``: see :func:`regnet.functions.direct_annotation`.
    * ``min_targets``: keep ``n_targets >= min_targets`` when it is positive.
    """
    cond = F.lit(True)
    if min_nes is not None:
        cond = cond & nan_safe_at_least(F.col("nes"), min_nes)
    if require_activating:
        cond = cond & F.coalesce(F.col("context").contains("activating"), F.lit(False))
    if require_direct_annotation:
        cond = cond & direct_annotation(F.col("annotation"))
    if min_targets and min_targets > 0:
        cond = cond & (F.col("n_targets") >= F.lit(min_targets))
    return flat.filter(cond)


def deduplicate_regulons(flat: DataFrame) -> DataFrame:
    """One row per (tf, target): the row with the largest NES.

    NaN and null NES rank below every number; ties go to the smallest motif id, then the
    largest weight. Implemented as ``min(struct(order key, row))`` per group so Spark
    combines map-side before shuffling.
    """
    nes_missing = F.col("nes").isNull() | F.isnan("nes")
    key = F.struct(
        nes_missing.cast("int").alias("k0"),
        F.when(nes_missing, F.lit(0.0)).otherwise(-F.col("nes")).alias("k1"),
        F.col("motif_id").alias("k2"),
        (-F.col("weight")).alias("k3"),
        *[F.col(c) for c in FLAT_REGULON_COLUMNS if c not in ("tf", "target")],
    )
    best = flat.groupBy("tf", "target").agg(F.min(key).alias("best"))
    return best.select(*[F.col(c) if c in ("tf", "target") else F.col(f"best.{c}").alias(c)
                         for c in FLAT_REGULON_COLUMNS])


def sorted_for_output(df: DataFrame) -> DataFrame:
    """Deduplicated tables are written sorted by TF, then target (range-partitioned sort)."""
    return df.orderBy("tf", "target")


def regulon_tables(regulons: DataFrame, **filter_args) -> dict[str, DataFrame]:
    """The four regulon tables: flat, filtered, dedup (of flat), filtered_dedup."""
    flat = flatten_regulons(regulons)
    filtered = filter_regulons(flat, **filter_args)
    return {
        "flat": flat,
        "filtered": filtered,
        "dedup": deduplicate_regulons(flat),
        "filtered_dedup": deduplicate_regulons(filtered),
    }


def union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack named tables of equal columns under a leading ``table`` column."""
    parts = [df.select(F.lit(name).alias("table"), *FLAT_REGULON_COLUMNS)
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_summary(stacked: DataFrame) -> DataFrame:
    """Rows and distinct TFs of each stacked table."""
    return stacked.groupBy("table").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.countDistinct("tf").alias("n_tfs"))


def _with_direction(flat: DataFrame) -> DataFrame:
    """Each row once per direction its context names, as ``sign`` ``(+)`` or ``(-)``."""
    directions = F.filter(
        F.array(F.when(F.col("context").contains("activating"), F.lit("(+)")),
                F.when(F.col("context").contains("repressing"), F.lit("(-)"))),
        lambda d: d.isNotNull())
    return (flat.filter(F.col("context").isNotNull())
            .select("tf", "motif_id", "target", "weight", F.explode(directions).alias("sign")))


def regulon_signatures(flat: DataFrame) -> DataFrame:
    """Gene set of each regulon: union of its targets over motifs.

    Context ``activating`` names the regulon ``TF(+)``, ``repressing`` names it ``TF(-)``;
    rows with null context are skipped. ``weight`` is the largest weight of the target.
    """
    return (_with_direction(flat).groupBy("tf", "sign", "target").agg(F.max("weight").alias("weight"))
            .select(F.concat("tf", "sign").alias("regulon"), "tf", "target", "weight"))


def regulon_sizes(flat: DataFrame) -> DataFrame:
    """Distinct target genes of each regulon signature and distinct motifs behind it."""
    return (_with_direction(flat).groupBy("tf", "sign")
            .agg(F.countDistinct("target").alias("n_genes"), F.countDistinct("motif_id").alias("n_motifs"))
            .select(F.concat("tf", "sign").alias("regulon"), "tf", "n_genes", "n_motifs"))
