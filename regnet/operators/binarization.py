"""On/off calling of regulon activity: value histograms, empirical CDFs, thresholds,
user overrides and the strict ``auc > threshold`` comparison.

Scale step: activity values are multiples of a regulon-specific step, so a regulon has at
most ``cutoff * |regulon| + 1`` distinct values however many cells are scored. The
histogram ``(regulon, auc, n)`` is therefore the compact input of every threshold method;
it is an aggregate with map-side combine, and everything after it works on bounded
groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regnet.operators import threshold_stats as TS
from regnet.session import ensure_checkpoint_dir

METHODS = ("hdt", "bic")


def value_histogram(scores: DataFrame) -> DataFrame:
    """Distinct activity values per regulon with their row counts (values exact)."""
    return scores.groupBy("regulon", "auc").agg(F.count(F.lit(1)).alias("n"))


def ecdf(histogram: DataFrame) -> DataFrame:
    """Empirical CDF per regulon from its histogram (groups bounded by distinct values)."""
    upto = Window.partitionBy("regulon").orderBy("auc") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy("regulon")
    return histogram.select(
        "regulon", "auc", "n",
        (F.sum("n").over(upto) / F.sum("n").over(everything)).alias("cdf"))


def unimodal_thresholds(scores: DataFrame) -> DataFrame:
    """Mean plus two population standard deviations of each regulon's activity."""
    return scores.groupBy("regulon").agg(
        (F.avg("auc") + F.lit(2.0) * F.stddev_pop("auc")).alias("threshold"))


def apply_overrides(thresholds: DataFrame, overrides: dict[str, float] | None) -> DataFrame:
    """Replace derived thresholds by user values; unknown regulon names are an error.

    Names match exactly. The override map is user input (small by nature); the check of
    unknown names brings back only names that do not match.
    """
    overrides = overrides or {}
    spark = thresholds.sparkSession
    if overrides:
        given = spark.createDataFrame([(k, float(v)) for k, v in overrides.items()],
                                      "regulon string, value double")
    else:
        given = spark.createDataFrame([], "regulon string, value double")
    unknown = [r["regulon"] for r in
               given.join(thresholds.select("regulon"), "regulon", "left_anti").collect()]
    if unknown:
        raise ValueError(f"threshold overrides name unknown regulon(s): {sorted(unknown)}")
    return thresholds.join(F.broadcast(given), "regulon", "left").select(
        "regulon", F.coalesce("value", "threshold").alias("threshold"),
        F.col("value").isNotNull().alias("overridden"))


def binarize(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``active = 1`` when ``auc > threshold`` (strict), else 0; one row per input row.

    Thresholds hold one row per regulon and are broadcast, so the comparison is a map-only
    stage over the scores.
    """
    th = F.broadcast(thresholds.select("regulon", "threshold"))
    return scores.join(th, "regulon", "left").select(
        "cell_id", "regulon", "auc", "threshold",
        F.coalesce((F.col("auc") > F.col("threshold")), F.lit(False)).cast("int").alias("active"))


def activity_share(calls: DataFrame) -> DataFrame:
    """Per regulon: scored cells, cells called on, and the threshold used."""
    return calls.groupBy("regulon").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("active").cast("long").alias("n_active"),
        F.first("threshold").alias("threshold"))


REGULON_STATS_SCHEMA = (
    "regulon string, n_values long, n_cells long, mean double, sd double, dip double, "
    "bic1 double, bic2 double, mean_low double, mean_high double, trough double")


def _regulon_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """All threshold ingredients of one regulon from its (value, count) histogram."""
    pdf = pdf.sort_values("auc")
    x = pdf["auc"].to_numpy(dtype=float)
    w = pdf["n"].to_numpy(dtype=float)
    n = w.sum()
    mean = float((w * x).sum() / n)
    sd = float(np.sqrt(max((w * (x - mean) ** 2).sum() / n, 0.0)))
    out = {"regulon": pdf["regulon"].iloc[0], "n_values": len(x), "n_cells": int(n),
           "mean": mean, "sd": sd, "dip": TS.dip(x, w), "bic1": None, "bic2": None,
           "mean_low": None, "mean_high": None, "trough": None}
    if len(x) > 1:
        fit = TS.gaussian_mixture(x, w)
        out.update(fit)
        out["trough"] = TS.kde_trough(x, w, fit["mean_low"], fit["mean_high"])
    return pd.DataFrame([out])


def regulon_statistics(histogram: DataFrame) -> DataFrame:
    """Per regulon: number of distinct values and cells, mean, population sd, dip,
    one- and two-component mixture BIC and means, and the density trough between the
    means. One grouped pandas task per regulon; its input is bounded by the regulon's
    distinct values."""
    return histogram.select("regulon", "auc", "n").groupBy("regulon").applyInPandas(
        _regulon_stats, REGULON_STATS_SCHEMA)


def null_dips(sizes: DataFrame, n_null: int = 1000, seed: int = 0) -> DataFrame:
    """Null distribution of the dip for each sample size ``m`` of ``sizes``: ``n_null``
    dips of ``m`` uniform draws, as ``(m, dips array<double>)`` sorted ascending.

    The null depends on ``m`` only (uniform draws are distinct), so one table serves
    every regulon with that many distinct values. Simulation ``i`` of size ``m`` uses a
    generator seeded by ``(seed, m, i)``: results do not depend on partitioning.
    """
    distinct_sizes = sizes.select(F.col("m").cast("long")).distinct()
    n_sizes = distinct_sizes.count()
    sims = distinct_sizes.select(
        "m", F.explode(F.sequence(F.lit(0), F.lit(n_null - 1))).alias("i"))
    # An explicit partition count: the simulation rows are few but costly, and must be
    # spread over all cores rather than coalesced by their (tiny) byte size.
    parallelism = sizes.sparkSession.sparkContext.defaultParallelism
    n_parts = max(1, min(n_sizes * n_null // 50 + 1, max(parallelism * 4, n_sizes * n_null // 2000)))
    sims = sims.repartition(n_parts, F.col("m"), F.col("i"))

    def simulate(batches):
        for b in batches:
            dips = [TS.null_dip(int(m), np.random.default_rng([seed, int(m), int(i)]))
                    for m, i in zip(b["m"], b["i"])]
            yield pd.DataFrame({"m": b["m"], "dip": dips})

    sim = sims.mapInPandas(simulate, "m long, dip double")
    return sim.groupBy("m").agg(F.array_sort(F.collect_list("dip")).alias("dips"))


def derive_thresholds(scores: DataFrame, method: str = "hdt", seed: int = 0,
                      n_null: int = 1000, alpha: float = 0.05) -> DataFrame:
    """Adaptive on/off threshold of every regulon.

    A regulon whose activity distribution is judged bimodal gets the trough of the
    kernel density between the two mixture means; any other gets mean + 2 population
    sd. Bimodality is Hartigan's dip test (``method='hdt'``: p-value
    ``(#null dips > dip + 1) / (n_null + 1) <= alpha``, no p-value when every null dip
    is 0) or the mixture BIC comparison (``method='bic'``: two components do not score
    a higher BIC than one).

    The scores are reduced to a value histogram first (aggregate with map-side
    combine); the per-regulon numerics and the null simulations then work on bounded
    inputs, and the null table is shared by regulons with equal numbers of values.
    """
    if method not in METHODS:
        raise ValueError(f"unknown bimodality method {method!r}; choose one of {METHODS}")
    stats = regulon_statistics(value_histogram(scores))
    if method == "hdt":
        ensure_checkpoint_dir(scores.sparkSession)
        stats = stats.checkpoint(eager=True)
        null = null_dips(stats.select(F.col("n_values").alias("m")), n_null, seed)
        tested = stats.join(null, stats["n_values"] == null["m"], "left").select(
            stats["*"],
            F.when(F.aggregate("dips", F.lit(0.0), lambda acc, v: acc + v) > 0,
                   (F.size(F.filter("dips", lambda v: v > F.col("dip"))) + 1)
                   / F.lit(float(n_null + 1))).alias("p_value"))
        bimodal = F.coalesce(F.col("p_value") <= F.lit(alpha), F.lit(False))
    else:
        tested = stats.withColumn("p_value", F.lit(None).cast("double"))
        bimodal = F.coalesce((F.col("n_values") > 1) & (F.col("bic2") <= F.col("bic1")),
                             F.lit(False))
    return tested.select(
        "regulon",
        F.when(bimodal, F.col("trough"))
        .otherwise(F.col("mean") + F.lit(2.0) * F.col("sd")).alias("threshold"),
        bimodal.alias("bimodal"), F.lit(method).alias("method"),
        "dip", "p_value", "n_values", "n_cells")
