"""Connected groups of similar items, found without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnet.llm.columns import positions
from regnet.llm.staging import settled, staged

SLICE = 2000            # members of a crowded key that one task compares with all others


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component = smallest node.

    Alternating star contraction: each node's larger neighbours are hung on its smallest
    neighbour, then its smaller ones, until only stars remain. The number of links never
    grows and a hub's links are only joined with its one minimum, so nothing collects the
    neighbours of a node.
    """
    return settled(lambda: _stars(links), "components")


def _stars(links: DataFrame) -> DataFrame:
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v")).distinct()
    seen = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"),
                                                        F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"),
                                                           F.col("m").alias("v"))
    return moved.union(lowest).distinct()


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets(key, id)`` whose key has several ids, with the ``weight`` of the id:
    how many items it meets over all its keys. The version that the others of a group were
    copied from meets the most."""
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = buckets.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("weight"),
                                                       F.collect_list("key").alias("keys"))
    return staged(met.select(F.explode("keys").alias("key"), "id", "weight"), "shared-buckets")


def group_by_buckets(shared: DataFrame, finer: list[DataFrame],
                     confirm: Callable[[DataFrame], DataFrame],
                     rest: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components of items that share buckets and whose similarity ``confirm`` accepts.

    ``shared`` comes from ``shared_buckets``, whose keys are the candidate search: similar items
    share several of them. The tables ``finer(key, id)`` hold keys that combine two such keys,
    so few but similar items agree on them. Ids are hashes. ``confirm`` takes candidate pairs
    ``(a, b)`` and returns those truly linked; many pairs may share one ``b``. Returns
    ``(node, component)`` for the linked items.

    At first each item is compared with the weightiest item it meets in any bucket. Copies that
    differ too much from each other are linked through their original in this way. Then the
    members of every bucket that still holds several components are compared with two members
    from different ones, and the same again in each of the finer tables. So large groups of
    copies become one component at the cost of their size and not its square.

    Links between ordinary members of a crowded bucket can be left after that. ``rest`` finds
    them: it takes ``(id, component)`` of all items that still share a bucket with another
    component, and returns every pair across components that may be similar.
    """
    centres = shared.groupBy("key").agg(F.max(F.struct("weight", F.col("id").alias("hub"))).alias("centre"))
    pairs = shared.join(centres, "key").where("id != centre.hub").groupBy("id") \
        .agg(F.max("centre").alias("centre")).select(F.col("id").alias("a"), F.col("centre.hub").alias("b"))

    def links_of(candidates: Callable[[], DataFrame]) -> DataFrame:
        return settled(lambda: confirm(candidates()).select("a", "b"), "links")

    components = connected_components(links_of(lambda: pairs))
    for turn, buckets in enumerate([shared.select("key", "id"), *finer]):
        links = links_of(lambda: _pairs_with_two(_mixed(buckets, components), turn))
        components = connected_components(components.toDF("a", "b").union(links))
    if rest is None:
        return components
    links = links_of(lambda: rest(staged(_mixed(shared.select("key", "id"), components).select("id", "component")
                                         .distinct(), "unsettled")))
    return connected_components(components.toDF("a", "b").union(links))


def _pairs_with_two(mixed: DataFrame, turn: int) -> DataFrame:
    """Every member of a bucket with one of two members from different components."""
    labelled = staged(mixed, "mixed-buckets")
    drawn = F.struct(F.xxhash64("component", F.lit(turn)), F.xxhash64("id", F.lit(turn)), "component", "id")
    hubs = labelled.groupBy("key").agg(F.min(drawn).alias("x"), F.max(drawn).alias("y"))
    hub = F.when(F.col("component") != F.col("x.component"), F.col("x.id")).otherwise(F.col("y.id"))
    return labelled.join(hubs, "key").select(F.col("id").alias("a"), hub.alias("b")).distinct()


def _mixed(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """``(key, id, component)`` of the buckets that hold several components."""
    labelled = buckets.join(components.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .where("lo < hi").select("key")
    return labelled.join(mixed, "key")


def pairs_across(keys: DataFrame, near: Callable[[str, str], Column]) -> DataFrame:
    """All pairs ``(a, b)`` of ids that share a key, belong to different components and are
    ``near``. ``keys`` holds ``key, id, component`` and what ``near`` needs; it gets the names of
    the two sides, whose columns are ``<side>.<column>``.

    The members of a key's largest component are not joined with each other, so the join makes
    at most about twice as many rows as there are pairs across components. Those of a crowded key
    are spread over tasks in slices of about ``SLICE`` members.
    """
    parts = keys.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"),
                                       F.ceil(F.sum("n") / SLICE).cast("int").alias("slices")) \
        .where("parts > 1").select("key", F.col("top.component").alias("top"), "slices")
    marked = staged(keys.join(largest, "key"), "crossing-keys")
    x = marked.where("component != top").withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int")).alias("x")
    y = marked.withColumn("slice", F.explode(positions(F.col("slices")))).alias("y")
    across = (F.col("x.key") == F.col("y.key")) & (F.col("x.slice") == F.col("y.slice")) \
        & (F.col("x.component") != F.col("y.component"))
    return x.join(y, across & near("x", "y")) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
