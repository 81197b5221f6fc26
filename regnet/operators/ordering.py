"""Distributed global ordering helpers: positions, exact percentiles, top-n per group.

A global ``row_number()`` window would move every row into one task. Instead rows are
range-partitioned and sorted, the sorted result is checkpointed (which freezes its
partitioning), and the position of a row is the number of rows in earlier partitions
plus its index inside its own partition. Only one count per partition reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regnet.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``name`` column: the row's position in ``order``.

    ``order`` must be a total order of the rows (add tie-breaking columns) for the
    positions to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if num_partitions:
        sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    else:
        sorted_df = df.orderBy(*order)
    frozen = sorted_df.checkpoint(eager=True)
    tagged = frozen.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    sizes = {r["_pid"]: r["n"] for r in
             tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = running
        running += sizes[pid]
    if not offsets:
        return frozen.withColumn(name, F.lit(None).cast("long"))
    offset_map = F.create_map(*[x for pid, off in offsets.items()
                                for x in (F.lit(pid), F.lit(off).cast("long"))])
    return tagged.withColumn(name, F.element_at(offset_map, F.col("_pid")) + F.col("_local")) \
        .drop("_pid", "_local")


def exact_percentile(values: DataFrame, column: str, p: float) -> float | None:
    """Exact ``p``-quantile (0..1) of ``column`` with linear interpolation between
    closest ranks, computed by a distributed sort instead of gathering every value
    into one aggregation buffer. Returns ``None`` for an empty input."""
    col = values.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    n = col.count()
    if n == 0:
        return None
    h = (n - 1) * p
    lo = int(h // 1)
    hi = min(lo + 1, n - 1)
    ranked = with_global_position(col, [F.col("v")], "pos")
    picked = {r["pos"]: r["v"] for r in ranked.filter(F.col("pos").isin(lo, hi)).collect()}
    low, high = picked[lo], picked[hi]
    return float(low + (h - lo) * (high - low)) if hi != lo else float(low)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_name: str = "rank", salt_buckets: int = 32,
                    salt_column: str | None = None) -> DataFrame:
    """Rows ranking ``<= n`` within each group under ``order`` (a total order), with a
    1-based ``rank_name`` column.

    Two phases keep a hot group from landing whole in one task: rows are first ranked
    inside ``(group, hash(salt) % salt_buckets)`` and cut to ``n``, then the at most
    ``salt_buckets * n`` survivors per group are ranked again. The result is exact
    because a group's top ``n`` is contained in the union of its buckets' top ``n``.
    """
    salt_src = F.col(salt_column) if salt_column else F.monotonically_increasing_id()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n) \
        .drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_name, F.row_number().over(w2).cast("int")) \
        .filter(F.col(rank_name) <= n)
