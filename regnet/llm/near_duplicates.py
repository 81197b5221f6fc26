"""Near-duplicate documents by compressed MinHash sketches.

A document is the set of its distinct word shingles. HyperMinHash keeps, for each of 128
slices of the hash space, only the order of magnitude (leading zeros) and ten mantissa bits
of the smallest hash. Four registers pack into one 64-bit value, which is at once a part of
the sketch and a band key: documents that agree on a band are compared. A pair is first
estimated from the sketches, corrected for registers that agree by chance, and then
confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnet.llm.columns import let, lower_ascii, positions, words
from regnet.llm.groups import group_by_buckets, pairs_across, shared_buckets
from regnet.llm.staging import settled, staged

SLICE_BITS = 7          # 128 registers
MANTISSA_BITS = 10
PER_BAND = 4            # registers of 16 bits in one long
BANDS = (1 << SLICE_BITS) // PER_BAND
FEW = 32                # members of a band value that are all compared with each other


def shingle_set(text: Column, size: int) -> Column:
    """Distinct hashed word shingles in ascending order; the whole text as one shingle when
    it has fewer words, none when it has no word."""
    def shingles(found: Column) -> Column:
        last = F.greatest(F.size(found) - size + 1, F.lit(1))
        return F.when(F.size(found) > 0, F.transform(
            F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(found, i, F.lit(size)))))
    hashed = let(words(lower_ascii(text)), shingles)
    return F.coalesce(F.array_sort(F.array_distinct(hashed)), F.array().cast("array<long>"))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """128 registers of one set, four per 64-bit value; an empty register is zero."""
    value = hashes.astype(np.int64).view(np.uint64)
    rest_bits = 64 - SLICE_BITS
    lowest = np.full(1 << SLICE_BITS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(lowest, (value >> np.uint64(rest_bits)).astype(np.int64),
                  value & np.uint64((1 << rest_bits) - 1))
    filled = lowest != np.iinfo(np.uint64).max
    # 53 bits are exact in a float, whose exponent counts the leading zeros.
    fraction, exponent = np.frexp((lowest >> np.uint64(rest_bits - 53)).astype(np.float64))
    mantissa = np.clip((2 * fraction - 1) * (1 << MANTISSA_BITS), 0, None).astype(np.int64)
    register = 1 + ((53 - exponent.astype(np.int64)) << MANTISSA_BITS) + mantissa
    return np.where(filled, register, 0).astype(np.uint16).view(np.int64)


def sketches(sets: Column) -> Column:
    @F.pandas_udf("array<long>")
    def of_sets(batch: pd.Series) -> pd.Series:
        return pd.Series([sketch(np.asarray(s, dtype=np.int64)) for s in batch])

    return of_sets(sets)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of sketched sets (rows of ``a`` and ``b``) and its standard error
    at a true similarity of 0.8.

    Registers of unrelated sets agree when their minima fall into one cell of the compressed
    scale; that chance depends on the set sizes and is taken out of the share of agreement.
    """
    a, b = (np.ascontiguousarray(x).view(np.uint16) for x in (a, b))
    used = np.maximum(((a != 0) | (b != 0)).sum(axis=1), 1)
    share = ((a == b) & (a != 0)).sum(axis=1) / used
    cell = 1 / (2 * np.log(2) * (1 << MANTISSA_BITS))
    chance = cell * n_a * n_b / np.square(n_a + n_b)
    return (share - chance) / (1 - chance), np.sqrt(0.16 / used)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each row of ``docs(doc_id, text)`` belongs to.

    Two documents are linked when ``100 * |intersection| >= percent * |union|`` of their
    shingle sets, and a group is what links connect. Returns one row per row of ``docs``:
    ``doc_id``, ``text_key`` (hash of the text, which tells rows with a repeated id apart),
    ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept``.

    Null, empty and blank texts have no shingles and stand alone. Rows without an id belong
    to groups but never name one, so they are kept only where no row of the group has an id.
    Repeated rows get equal results. Other columns are ignored.

    The banding misses a pair at exactly 80% with a chance of about 5e-8.
    """
    return settled(lambda: _groups(docs, shingle_words, percent), "near-copies")


def _groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    rows = staged(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                    shingle_set(F.col("text"), shingle_words).alias("shingles"))
        .select("doc_id", "text_key", F.size("shingles").cast("long").alias("n_shingles"),
                F.xxhash64("shingles").alias("id"), sketches(F.col("shingles")).alias("sketch")),
        "sketches")
    # Equal sets are one node from here on, however many copies there are.
    sets = staged(rows.where("n_shingles > 0").groupBy("id").agg(
        F.min(F.struct("text_key", "doc_id")).alias("sample"),
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "distinct-sets")

    bands = sets.select("id", F.posexplode("sketch").alias("band", "value")).where("value != 0") \
        .select(F.xxhash64("band", "value").alias("key"), "id")
    buckets = shared_buckets(bands)
    met = staged(sets.join(buckets.select("id").distinct(), "id"), "candidate-sets")
    full = _full_sets(docs, met, shingle_words)
    sizes = met.select("id", "n_shingles", "sketch")
    components = group_by_buckets(buckets, [_band_pairs(met, step) for step in (1, 2, 3)],
                                  lambda pairs: _confirmed(pairs, sizes, full, percent),
                                  lambda left: _pairs_left(left, buckets, sizes, full, percent))

    named = sets.join(components.withColumnRenamed("node", "id"), "id", "left") \
        .select("id", "first_id", F.coalesce("component", "id").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select("id", "component_id")
    grouped = rows.where("n_shingles > 0").join(named, "id")
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    result = ["doc_id", "text_key", "n_shingles", "component_id"]
    return grouped.select(result).union(alone.select(result)) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _band_pairs(sets: DataFrame, step: int) -> DataFrame:
    """Keys of two bands each: a used band with the one ``step`` used bands further on."""
    used = F.filter(F.transform("sketch", lambda v, i: F.struct(i.alias("i"), v.alias("v"))),
                    lambda band: band["v"] != 0)
    keys = let(used, lambda bands: F.transform(positions(F.size(bands)), lambda k: F.xxhash64(
        F.get(bands, k), F.get(bands, (k + step) % F.size(bands)))))
    return sets.select(F.explode(keys).alias("key"), "id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, with all its columns.

    The row with the smallest id stays; rows that repeat in id and text are one document.
    Texts without words have no copies, so all of them stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    kept = groups.where("kept").groupBy("doc_id", "text_key").agg(
        (F.max("n_shingles") == 0).alias("blank"))
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("row_id"),
                       F.xxhash64(docs["text"]).alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    own = F.when(F.col("blank"), F.monotonically_increasing_id())
    return rows.join(kept, same).withColumn("own", own) \
        .dropDuplicates(["row_id", "row_key", "own"]).select("row.*")


def _full_sets(docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """``(id, shingles)`` of every one of ``sets``, from one sample text each."""
    wanted = sets.select("id", F.col("sample.text_key").alias("text_key"),
                         F.col("sample.doc_id").alias("key_id"))
    texts = docs.select(F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("text_key"), "text")
    same = texts["key_id"].eqNullSafe(wanted["key_id"]) & (texts["text_key"] == wanted["text_key"])
    return staged(texts.join(wanted, same).select("id", "text").dropDuplicates(["id"])
                  .select("id", shingle_set(F.col("text"), size).alias("shingles")), "full-sets")


def _pairs_left(left: DataFrame, buckets: DataFrame, sizes: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``left(id, component)`` across components that share a band and may reach ``percent``.

    In a large corpus most sets meet a few others in some band by chance. Those few are compared at
    once, which is far less than to sort all their shingles. That is left to the members of crowded bands.
    """
    met = staged(buckets.select("key", "id").join(left.join(sizes.select("id", "n_shingles"), "id"), "id"), "met-sets")
    crowded = met.groupBy("key").agg(F.count("*").alias("members")).where(F.col("members") > FEW).select("key")

    def near(x: str, y: str) -> Column:
        n = f"{x}.n_shingles", f"{y}.n_shingles"
        return 100 * F.least(*n) >= percent * F.greatest(*n)

    crowd = met.join(crowded, "key").select("id", "component").distinct()
    return pairs_across(met.join(crowded, "key", "left_anti"), near).union(_rare_shingle_pairs(crowd, full, percent))


def _rare_shingle_pairs(left: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``left(id, component)`` across components that may reach ``percent``.

    The shingles of each set are put in one common order, rarest first. What two sets share
    can't exceed what either has from their first common shingle on. So similar sets have a
    common shingle near the start of both, where a text shared by a crowd doesn't reach.
    """
    sets = staged(full.join(left, "id"), "unsettled-sets")
    tokens = sets.select("id", F.explode("shingles").alias("key"))
    common = tokens.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = tokens.join(common, "key").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("sets", "key"))).alias("found")) \
        .join(sets.select("id", "component", F.size("shingles").alias("n")), "id")
    # Shingles of one set only come first; ``rest`` counts those from the given one on.
    keys = ordered.select("id", "component", "n", F.size("found").alias("size"), F.posexplode("found").alias("at", "s")) \
        .select("id", "component", "n", F.col("s.key").alias("key"), (F.col("size") - F.col("at")).alias("rest")) \
        .where(100 * F.col("rest") >= percent * F.col("n"))

    def near(x: str, y: str) -> Column:
        return (100 + percent) * F.least(f"{x}.rest", f"{y}.rest") >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))

    return pairs_across(staged(keys, "rare-shingles"), near)


def _confirmed(pairs: DataFrame, sizes: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    def side(name: str) -> DataFrame:
        return sizes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col("sketch").alias(f"s_{name}"))

    @F.pandas_udf("boolean")
    def plausible(s_a: pd.Series, s_b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(s_a):
            return pd.Series([], dtype=bool)
        value, error = estimate(np.stack(s_a), np.stack(s_b), n_a.to_numpy(float), n_b.to_numpy(float))
        return pd.Series(value + 5 * error >= percent / 100)

    likely = staged(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(plausible("s_a", "s_b", "n_a", "n_b"))
        # A set with very many partners is sent to several tasks, each with some of them.
        .select("a", "b", F.pmod(F.xxhash64("a"), F.lit(64)).alias("part")), "likely-pairs")
    left = likely.join(full.toDF("a", "set_a"), "a")
    right = likely.select("b", "part").distinct().join(full.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return left.join(right, ["b", "part"]).withColumn("common", common) \
        .where(100 * F.col("common") >= percent * union)
