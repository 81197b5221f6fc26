"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of shuffled documents that is served at a speed equal to its target
size. A document's virtual finish time is the number of words its source has delivered up
to and including it, divided by the target. Sorting all documents by that time interleaves
the sources in the wanted proportion at every point of the mix, and the mix ends where its
running length reaches the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regnet.llm.columns import n_words, positions
from regnet.llm.staging import staged

ROWS_PER_SLICE = 5_000
STEPS = 4_096


def target_sizes(sizes: DataFrame, budget: float, repeats: int) -> DataFrame:
    """``target`` of every row of ``sizes(source, source_size, weight)``: ``budget`` times
    all sizes, shared by weight, no source above ``repeats`` times its own size.

    What a full source can't take goes to the others by weight. Sorted by the level at which
    a source is full, the full ones come first, so running sums give the common level of the
    rest directly. There is one row per source.
    """
    order = Window.partitionBy(F.lit(0)).orderBy("full_at", "source")
    everything = Window.partitionBy(F.lit(0))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    limited = sizes.withColumn("most", F.col("source_size") * F.lit(float(repeats))) \
        .withColumn("full_at", F.col("most") / F.col("weight")) \
        .withColumn("left", F.least(F.sum("source_size").over(everything) * F.lit(float(budget)),
                                    F.sum("most").over(everything))
                    - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        .withColumn("level", F.col("left") / (
            F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))) \
        .withColumn("open", F.col("full_at") > F.col("level")) \
        .withColumn("common", F.min(F.when(F.col("open"), F.struct("full_at", "source", "level")))
                    .over(everything)["level"])
    return limited.select("source", "source_size", F.when(
        F.col("open"), F.col("common") * F.col("weight")).otherwise(F.col("most")).alias("target"))


def repeating_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                            place % len(weights)))


def mix_sources(docs: DataFrame, weights: list[float], budget: float = 1.5, repeats: int = 2,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, text)``.

    Returns per row ``doc_id``, ``text_key`` (hash of the text), ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from its source) and ``finishes``: the virtual
    finish times of the taken passes through the document, at most ``repeats``. The result
    depends on the rows and the seed only.

    A null source is a source of its own, null and blank texts have size zero and are taken
    once if their turn comes within the budget. Repeated rows are documents of their own.
    Other columns are ignored.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    rows = staged(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source",
                              n_words(F.col("text")).alias("size"), draw.alias("draw")), "sizes")
    # The shuffled order is cut into slices by the leading part of the draw. A source's
    # running sum is then a sum over its earlier slices plus one within the slice.
    slices = max(1, -(-rows.count() // ROWS_PER_SLICE))
    rows = rows.withColumn("slice", F.pmod(F.shiftright("draw", 20), F.lit(slices)))
    per_slice = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = target_sizes(repeating_weights(sizes, weights), budget, repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.withColumn("start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])) \
        .select(starts["source"].alias("in_source"), F.col("slice").alias("in_slice"),
                "start", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "text_key") \
        .rowsBetween(Window.unboundedPreceding, 0)
    served = rows.withColumn("run", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slice") == F.col("in_slice")))
    done = F.col("start") + F.col("run")
    finishes = F.when(F.col("target") > 0, F.transform(
        positions(F.lit(repeats)), lambda k: (k * F.col("source_size") + done) / F.col("target"))) \
        .otherwise(F.array(F.lit(1.0)))
    timed = staged(served.select("doc_id", "text_key", "source", "size", "source_size", "target",
                                 "draw", finishes.alias("finishes")), "finish-times")
    time, drawn = _end_of_mix(timed, targets)
    return timed.withColumn("finishes", F.filter("finishes", lambda t: (t < time) | (
        (t == time) & (F.col("draw") <= drawn)))).drop("draw")


def _end_of_mix(timed: DataFrame, targets: DataFrame) -> tuple[Column, Column]:
    """Finish time and draw of the last document within the budget.

    The span of time in which the budget runs out is cut into ``STEPS`` parts, whose sums tell
    the part to go on with, until it holds few enough documents to sort. Documents without words
    don't change the sums, and those with words have different times within a source.
    """
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    passes = timed.where("size > 0").select("size", "draw", F.explode("finishes").alias("time"))
    low, high, n, words = passes.agg(F.min("time"), F.max("time"), F.count("*"), F.sum("size")).first()
    if not n or words <= budget:
        return F.lit(float("inf")), F.lit(0)
    before = 0      # words of the mix ahead of the span
    while n > ROWS_PER_SLICE and low < high:
        step = F.least(F.floor((F.col("time") - low) / (high - low) * STEPS), F.lit(STEPS - 1))
        parts = passes.where(F.col("time").between(low, high)).groupBy(step.alias("step")).agg(
            F.sum("size").alias("words"), F.count("*").alias("n"),
            F.min("time").alias("low"), F.max("time").alias("high")).orderBy("step").collect()
        for part in parts:
            if before + part["words"] > budget:
                break
            before += part["words"]
        low, high, n = part["low"], part["high"], part["n"]
    order = Window.partitionBy(F.lit(0)).orderBy("time", "draw").rowsBetween(Window.unboundedPreceding, 0)
    last = passes.where(F.col("time").between(low, high)).withColumn("total", F.sum("size").over(order)) \
        .where(F.col("total") <= budget - before).orderBy(F.desc("time"), F.desc("draw")).first()
    if last is None:    # the first document of the span is already too long
        return F.lit(low), F.lit(-(1 << 63))
    return F.lit(last["time"]), F.lit(last["draw"])


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: every column of ``docs``, one row per pass through a taken document,
    sorted by virtual finish time across the cluster.

    Null and blank texts are in the mix once if their turn comes within the budget. Documents
    with equal times are in the order of a hash of their ids. Repeated rows are each taken as
    often as their turn comes.
    """
    plan = mix_sources(docs, weights, **options)
    # Rows that agree in id, source and text share one key. Their passes are put on one of them.
    key = F.struct("doc_id", "source", "text_key").alias("key")
    taken = plan.select(key, F.explode("finishes").alias("finish")) \
        .groupBy("key").agg(F.collect_list("finish").alias("finishes"))
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        docs["doc_id"], docs["source"], F.xxhash64(docs["text"]).alias("text_key")).alias("key"))
    # Grouping and join use the same key, so whole documents travel once before the sort.
    return rows.groupBy("key").agg(F.first("row").alias("row")).join(taken, "key") \
        .select("row", F.explode("finishes").alias("finish")) \
        .orderBy("finish", F.xxhash64("row.doc_id")).select("row.*")
