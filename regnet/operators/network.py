"""TF-to-target edges: cleaning, TF restriction, percentile cuts, top-n rules, expression
correlation, and candidate TF modules for motif enrichment.

Edges are a reference-sized table (they grow with the study, not with every cell), but
hub TFs hold many targets, so per-TF work uses the salted two-phase top-n of
:mod:`regnet.operators.ordering` and correlation is computed from sparse sufficient
statistics instead of dense expression vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnet.operators.ordering import exact_percentile, top_n_per_group, with_global_position
from regnet.session import ensure_checkpoint_dir
from regnet.sinks.writers import default_run_dir, materialize

# Cells whose values one task holds, and targets multiplied at a time.
BLOCK_CELLS = 8192
PRODUCT_TARGETS = 1


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Identical repeated rows once."""
    return edges.select("tf", "target", "importance").dropDuplicates()


def restrict_to_tfs(edges: DataFrame, tfs: DataFrame) -> DataFrame:
    """Edges whose TF equals a listed name exactly; repeated list entries add nothing."""
    return edges.join(tfs.select("tf").distinct(), "tf", "left_semi")


def clean_edges(edges: DataFrame) -> DataFrame:
    """Edges for module building: NaN importance and self-loops dropped, a repeated
    pair keeps its largest importance."""
    return (edges.filter(~F.isnan("importance") & (F.col("tf") != F.col("target")))
            .groupBy("tf", "target").agg(F.max("importance").alias("importance")))


def importance_order():
    """Importance descending with NaN last, then tf, then target."""
    return [F.isnan("importance").asc(), F.col("importance").desc(),
            F.col("tf").asc(), F.col("target").asc()]


def ranked_edge_list(edges: DataFrame, tfs: DataFrame) -> DataFrame:
    """Publishable list: distinct rows of listed TFs with their 0-based position in
    importance order (a distributed sort; no single-task window)."""
    kept = restrict_to_tfs(distinct_edges(edges), tfs)
    ranked = with_global_position(kept, importance_order(), "position")
    return ranked.select("position", "tf", "target", "importance")


def percentile_cut(edges: DataFrame, p: float, approximate: bool = False,
                   accuracy: int = 10_000) -> DataFrame:
    """Distinct, non-NaN edges with ``|importance| >= t``, ``t`` the ``p``-th percentile
    of ``|importance|`` (0-100). Exact by distributed sort, or approximate with a
    bounded-memory quantile sketch whose rank error is ``1/accuracy`` of the rows."""
    rows = distinct_edges(edges).filter(~F.isnan("importance"))
    mag = rows.select(F.abs("importance").alias("m"))
    if approximate:
        t = mag.agg(F.percentile_approx("m", p / 100.0, accuracy)).first()[0]
    else:
        t = exact_percentile(mag, "m", p / 100.0)
    if t is None:
        return rows.limit(0)
    return rows.filter(F.abs("importance") >= F.lit(t))


def top_targets_per_tf(clean: DataFrame, n: int = 50) -> DataFrame:
    """Each TF's ``n`` highest-importance targets, ties by target; ``rank`` 1-based."""
    return top_n_per_group(clean, ["tf"], [F.desc("importance"), F.asc("target")], n,
                           salt_column="target")


def top_tfs_per_target(clean: DataFrame, n: int = 5) -> DataFrame:
    """Each target's ``n`` highest-importance TFs, ties by TF; ``rank`` 1-based."""
    return top_n_per_group(clean, ["target"], [F.desc("importance"), F.asc("tf")], n,
                           salt_column="tf")


def pair_correlation(pairs: DataFrame, entries: DataFrame, n_cells: int) -> DataFrame:
    """Pearson correlation over ``n_cells`` cells for each ``(tf, target)`` pair.

    ``entries`` are the sparse values ``(cell_id, gene_id, cnt)`` of the cells, one per cell and
    gene (absent = 0). Sums and sums of squares per gene come from one aggregate, the products
    from :func:`pair_products`. Zero variance gives null.
    """
    nz = entries.filter(F.col("cnt") != 0)
    stats = nz.groupBy("gene_id").agg(F.sum("cnt").alias("s1"), F.sum(F.col("cnt") ** 2).alias("s2"))
    cross = pair_products(pairs, nz, n_cells)
    sx = stats.select(F.col("gene_id").alias("tf"), F.col("s1").alias("sx1"), F.col("s2").alias("sx2"))
    sy = stats.select(F.col("gene_id").alias("target"), F.col("s1").alias("sy1"), F.col("s2").alias("sy2"))
    n = F.lit(float(n_cells))
    full = (pairs.join(cross, ["tf", "target"], "left").join(sx, "tf", "left").join(sy, "target", "left")
            .fillna(0.0, ["sxy", "sx1", "sx2", "sy1", "sy2"]))
    mx, my = F.col("sx1") / n, F.col("sy1") / n
    vx = F.col("sx2") / n - mx * mx
    vy = F.col("sy2") / n - my * my
    cov = F.col("sxy") / n - mx * my
    # clamp rounding overshoot; greatest/least skip nulls, so apply them only to values
    rho = F.when((vx > 0) & (vy > 0),
                 F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
    return full.select("tf", "target", rho.alias("rho"))


MODULE_RULES_BY_WEIGHT = (("weight>75.0%", 0.75), ("weight>90.0%", 0.90))
MODULE_RULES_TOP_TARGETS = (("top50", 50),)
MODULE_RULES_TOP_FACTORS = (("top5perTarget", 5), ("top10perTarget", 10), ("top50perTarget", 50))


def module_members(clean: DataFrame, rho: DataFrame, min_genes: int = 20,
                   threshold: float = 0.03) -> DataFrame:
    """Candidate modules ``(tf, rule, direction, gene)`` from clean edges.

    Rules: importance above the 75th / 90th percentile of all clean importances; each
    TF's top 50 targets; each target's top 5 / 10 / 50 TFs. Direction from the
    correlation ``rho`` of TF and target (> threshold activating, < -threshold
    repressing, otherwise dropped). A module holds its targets plus the TF itself and
    is kept when it has at least ``min_genes`` genes.

    The edge and correlation tables are read by every rule, so they are checkpointed
    once (lineage cut, one computation); so is the result, which later steps read
    several times.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    clean = clean.checkpoint(eager=True)
    rho = rho.checkpoint(eager=True)
    parts = []
    for rule, q in MODULE_RULES_BY_WEIGHT:
        t = exact_percentile(clean, "importance", q)
        if t is not None:
            parts.append(clean.filter(F.col("importance") > F.lit(t))
                         .select("tf", "target", F.lit(rule).alias("rule")))
    for rule, n in MODULE_RULES_TOP_TARGETS:
        parts.append(top_targets_per_tf(clean, n).select("tf", "target", F.lit(rule).alias("rule")))
    widest = max(n for _, n in MODULE_RULES_TOP_FACTORS)
    per_target = top_tfs_per_target(clean, widest)
    for rule, n in MODULE_RULES_TOP_FACTORS:
        parts.append(per_target.filter(F.col("rank") <= n)
                     .select("tf", "target", F.lit(rule).alias("rule")))
    edges = parts[0]
    for part in parts[1:]:
        edges = edges.unionByName(part)
    direction = (F.when(F.col("rho") > threshold, "activating")
                 .when(F.col("rho") < -threshold, "repressing"))
    tagged = edges.join(rho, ["tf", "target"]).select(
        "tf", "rule", direction.alias("direction"), F.col("target").alias("gene")) \
        .filter(F.col("direction").isNotNull())
    with_tf = tagged.unionByName(
        tagged.select("tf", "rule", "direction", F.col("tf").alias("gene"))).distinct()
    sizes = with_tf.groupBy("tf", "rule", "direction").agg(F.count(F.lit(1)).alias("n"))
    keep = sizes.filter(F.col("n") >= min_genes).select("tf", "rule", "direction")
    return with_tf.join(keep, ["tf", "rule", "direction"], "left_semi").checkpoint(eager=True)


def pair_products(pairs: DataFrame, entries: DataFrame, n_cells: int) -> DataFrame:
    """``(tf, target, sxy)``: the sum over all cells of TF value times target value, by pair.

    Cells are dealt into blocks. A task holds the values of one block of cells and takes a few targets
    at a time: it multiplies their columns with those of the TFs they are paired with, in the cells
    where one of the targets has a value. So the work follows stored values and wanted pairs, not all
    TFs times all targets. The sums leave the task and are added up over blocks. Values travel once,
    the pairs once for each block, as two numbers each. The numbers of the genes are stored as a table,
    so that Spark knows its size and sends it to the values while it is small.
    """
    listed = pairs.select(F.explode(F.array("tf", "target")).alias("gene_id")).distinct()
    genes = materialize(
        with_global_position(listed, [F.col("gene_id")], "gene").select("gene_id", F.col("gene").cast("int")),
        default_run_dir(pairs.sparkSession, "gene-numbers"))
    n_blocks = -(-n_cells // BLOCK_CELLS) or 1
    cell = F.xxhash64("cell_id")
    values = entries.join(genes, "gene_id").select(
        F.pmod(cell, F.lit(n_blocks)).cast("int").alias("block"), cell.alias("cell"), "gene", F.col("cnt").cast("double"))
    numbered = (pairs.join(genes.toDF("tf", "x"), "tf").join(genes.toDF("target", "y"), "target")
                .select("tf", "target", "x", "y"))
    wanted = numbered.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "x", "y")

    def multiply(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        asked = asked[["x", "y"]].sort_values("y", ignore_index=True)
        if held.empty or asked.empty:
            return asked.assign(sxy=0.0)
        cells, rows = np.unique(held["cell"].to_numpy(), return_inverse=True)
        held = held.assign(row=rows).sort_values("gene")
        gene, row, value = (held[c].to_numpy() for c in ("gene", "row", "cnt"))

        def entries_of(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Row, column and value of the entries of a sorted list of genes, column by column."""
            column = np.searchsorted(chosen, gene).clip(max=len(chosen) - 1)
            own = np.flatnonzero(chosen[column] == gene)
            return row[own], column[own], value[own]

        factors, x = np.unique(asked["x"].to_numpy(), return_inverse=True)
        targets, y = np.unique(asked["y"].to_numpy(), return_inverse=True)
        factor_values = np.zeros((len(cells), len(factors)))
        at_row, at_column, stored = entries_of(factors)
        factor_values[at_row, at_column] = stored
        at_row, at_column, stored = entries_of(targets)
        edges = np.append(np.arange(0, len(targets), PRODUCT_TARGETS), len(targets))
        sums = np.zeros(len(asked))
        for start, first, last, lo, hi in zip(edges, *(np.searchsorted(sorted_, cut) for sorted_ in (at_column, y)
                                                       for cut in (edges[:-1], edges[1:]))):
            used, place = np.unique(at_row[first:last], return_inverse=True)
            paired, which = np.unique(x[lo:hi], return_inverse=True)
            target_values = np.zeros((len(used), PRODUCT_TARGETS))
            target_values[place, at_column[first:last] - start] = stored[first:last]
            # not a BLAS product: for arrays this small, starting its threads takes longer than the sums
            products = np.einsum("cf,ct->ft", factor_values[np.ix_(used, paired)], target_values)
            sums[lo:hi] = products[which, y[lo:hi] - start]
        return asked.assign(sxy=sums)

    sums = (values.groupBy("block").cogroup(wanted.groupBy("block"))
            .applyInPandas(multiply, "x int, y int, sxy double").groupBy("x", "y").agg(F.sum("sxy").alias("sxy")))
    return numbered.join(sums, ["x", "y"]).select("tf", "target", "sxy")
