"""Removal of lines that repeat across a corpus, also with small changes.

Lines are normalised and hashed to 64-bit SimHashes: similar lines differ in few bits. The
bits are cut into blocks, and lines that agree on two blocks are compared by edit distance. A changed
word flips many bits of a short line, so lines are also compared when the first or last half, or in
longer lines the first or last quarter, of their words agrees: an edit in one place leaves one of the
halves whole. In crowded blocks and pieces, a few comparisons per line join the copies first; then all
pairs that are still apart are compared. Of every connected group of lines the first occurrence stays.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnet.llm.columns import let, positions
from regnet.llm.groups import group_by_buckets, pairs_across, shared_buckets
from regnet.llm.staging import settled, staged

BITS = 64
BLOCKS = 4              # any two of them form a key of 32 bits
LEAST_WORDS = {2: 2, 4: 4}      # words of a half and of a quarter that count as a piece
PARTS = 64              # tasks that share the partners of one line
COUNTED = ["etao", "insr", "lhdc", "umpg"]      # letters whose numbers share a long


def normalised(line: Column) -> Column:
    """Lower case, digits as zero, every run of other characters as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{Nd}", "0"), r"[^\p{L}0]+", " "))


def simhash(line: Column) -> Column:
    """Bit i is set when most word hashes of a normalised line have it set.

    Only words of four letters and more count, if there are any: the short ones are much the
    same in all lines and would make unrelated lines look alike.

    The counts of several bits share a long, so a line of up to 63 words takes eight additions
    per word, and a longer one as many as its counts need room. Counting starts so high that a
    count carries into the same bit of its field exactly when it is a majority.
    """
    def lanes(hashes: Column, width: int) -> Column:
        """The majority of each bit, counted in fields of ``width`` bits."""
        fields = sum(1 << at for at in range(0, BITS, width))
        carry = width - 2           # the topmost field must stay below the sign bit
        start = ((1 << carry) - 1 - F.shiftright(F.size(hashes), 1)).cast("long") * F.lit(fields)

        def majority(shift: Column) -> Column:
            counted = F.aggregate(hashes, start, lambda total, h: total + F.call_function(
                "shiftrightunsigned", h, shift).bitwiseAND(F.lit(fields)))
            return F.call_function("shiftleft", F.shiftrightunsigned(counted, carry).bitwiseAND(F.lit(fields)), shift)

        return F.aggregate(positions(F.lit(width)), F.lit(0).cast("long"),
                           lambda bits, shift: bits.bitwiseOR(majority(shift)))

    def telling(words: Column) -> Column:
        longer = F.filter(words, lambda w: F.length(w) >= 4)
        return let(longer, lambda found: F.when(F.size(found) > 0, found).otherwise(words))

    hashes = F.transform(let(F.split(line, " "), telling), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.when(F.size(h) < 1 << 6, lanes(h, 8)).when(
        F.size(h) < 1 << 14, lanes(h, 16)).otherwise(lanes(h, 32)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def block_keys(sim: Column, blocks: int) -> Column:
    """One key per choice of ``blocks`` blocks."""
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), sim.bitwiseAND(F.lit(_signed(sum(chosen)))))
                     for i, chosen in enumerate(combinations(masks, blocks))])


def piece_keys(line: Column) -> Column:
    """Keys of the first and last words of a line, by halves and quarters.

    With ``n`` words a half has ``n / 2`` or ``(n - 1) / 2`` of them, rounded down. So two lines of
    which one has a word more than the other still have a size in common.
    """
    def keys(words: Column) -> Column:
        n = F.size(words)
        sizes = [(F.floor((n - less) / parts).cast("int"), least) for parts, least in LEAST_WORDS.items() for less in (0, 1)]
        pieces = [F.when(size >= least, F.xxhash64(F.lit(end), F.slice(words, start, size)))
                  for size, least in sizes for end, start in (("first", F.lit(1)), ("last", n - size + 1))]
        return F.array_distinct(F.array_compact(F.array(*pieces)))

    return let(F.split(line, " "), keys)


def repeated_lines(docs: DataFrame, min_length: int = 12, percent: int = 90) -> DataFrame:
    """``(row_id, row_key, dropped)``: the line numbers that repeat an earlier line, for the
    rows of ``docs(doc_id, text)`` that have some.

    Lines count from ``min_length`` letters, digits and spaces on; shorter ones, such as a closing
    bracket or "contents", give a text its form. Two lines are linked when their edit distance is
    at most ``100 - percent`` per cent of the longer one; lines without spaces only when they are
    equal. The first line of a connected group, by document id and position, stays.
    """
    keyed = docs.select(F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"), "text")
    # Normalised before the explode, where Catalyst can't repeat the work for each use of a line.
    lines = keyed.select("row_id", "row_key", F.posexplode(
        F.transform(F.split("text", "\n"), normalised)).alias("at", "line")) \
        .where(F.length("line") >= min_length)
    lines = staged(lines.select("row_id", "row_key", "at", F.xxhash64("line").alias("id"),
                                F.length("line").alias("length"), F.concat(
                                    block_keys(simhash(F.col("line")), 2), piece_keys(F.col("line"))).alias("keys")),
                   "lines")
    place = F.struct("row_id", "row_key", "at")
    distinct = staged(lines.groupBy("id").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), F.first("length").alias("length"),
        F.first("keys").alias("keys")), "distinct-lines")

    keys = distinct.select("id", F.explode("keys").alias("key"))
    buckets = shared_buckets(keys)
    met = distinct.join(buckets.select("id").distinct(), "id")
    texts = _texts(keyed, met)
    components = group_by_buckets(buckets, [buckets.select("key", "id")],
                                  lambda pairs: _similar(pairs, texts, percent),
                                  lambda left: _pairs_left(left, buckets, texts, percent))

    named = distinct.join(components.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    groups = named.groupBy("component").agg(F.min("first").alias("keep"), F.sum("n").alias("total")) \
        .where("total > 1")
    keep = named.join(groups, "component").select("id", "keep")
    # Rows that repeat in full are one document: a line of theirs never repeats itself.
    return lines.join(keep, "id").where(place != F.col("keep")).groupBy("row_id", "row_key") \
        .agg(F.collect_set("at").alias("dropped"))


def _texts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, line)`` of the distinct lines that have a candidate, with length ``n`` and letter counts."""
    places = wanted.groupBy(F.col("first.row_id").alias("in_id"), F.col("first.row_key").alias("in_key")) \
        .agg(F.collect_list("first.at").alias("ats"))
    same = keyed["row_id"].eqNullSafe(places["in_id"]) & (keyed["row_key"] == places["in_key"])
    found = keyed.join(places, same).select(F.explode(let(
        F.split("text", "\n"), lambda all_: F.transform("ats", lambda at: F.get(all_, at)))).alias("line"))
    return staged(found.select(normalised(F.col("line")).alias("line"))
                  .select(F.xxhash64("line").alias("id"), "line").dropDuplicates(["id"])
                  .select("id", "line", F.length("line").alias("n"), *[
                      letter_counts(F.col("line"), letters).alias(letters) for letters in COUNTED]), "line-texts")


def letter_counts(line: Column, letters: str) -> Column:
    """How often each of four letters occurs, up to 15 times, as that many set bits per letter."""
    def bits(letter: str) -> Column:
        count = F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit("")))
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.least(count, F.lit(15))) - 1

    return sum(bits(letter) * F.lit(1 << 15 * i) for i, letter in enumerate(letters))


def _alike(x: str, y: str, percent: int) -> Column:
    """False for lines that length or letters show to be too different.

    An edit changes the numbers of at most two letters by one each, so lines whose letters differ by
    more than twice the allowed edits can't be similar.
    """
    shorter, longer = F.least(f"{x}.n", f"{y}.n"), F.greatest(f"{x}.n", f"{y}.n")
    differing = sum(F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in COUNTED)
    return (100 * shorter >= percent * longer) & (50 * differing <= (100 - percent) * longer)


def _pairs_left(left: DataFrame, buckets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``left(id, component)`` across components that share a bucket and may be similar."""
    lines = staged(texts.drop("line").join(left, "id"), "lines-left")
    return pairs_across(buckets.select("key", "id").join(lines, "id"), lambda x, y: _alike(x, y, percent))


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose edit distance is small enough."""
    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.struct("n", *COUNTED).alias(f"of_{name}"))

    # A line with very many partners is sent to several tasks, each with some of them.
    likely = staged(pairs.join(side("a"), "a").join(side("b"), "b").where(_alike("of_a", "of_b", percent))
                    .select("a", "b", F.pmod(F.xxhash64("a"), F.lit(PARTS)).alias("part"),
                            F.floor(F.greatest("of_a.n", "of_b.n") * (100 - percent) / 100).cast("int")
                            .alias("allowed")), "likely-lines")
    lines = texts.select("id", "line")
    # The comparison takes far longer than its rows take room, so their number of tasks is fixed.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = likely.join(lines.toDF("a", "t_a"), "a").repartition(tasks, "b", "part")
    right = likely.select("b", "part").distinct().join(lines.toDF("b", "t_b"), "b")
    # Most copies differ in little, which a narrow search tells in a fraction of the time. -1: more than allowed
    return left.join(right, ["b", "part"]).where(F.expr(
        "levenshtein(t_a, t_b, allowed div 8) >= 0 or levenshtein(t_a, t_b, allowed) >= 0"))


def without_repeated_lines(docs: DataFrame, min_length: int = 12, percent: int = 90) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all columns and their order stay.

    A document of which nothing but blank lines would be left is a copy and goes. Null and
    blank texts stay as they are. Rows that repeat in full keep or lose the same lines.
    """
    drops = settled(lambda: repeated_lines(docs, min_length, percent), "repeated-lines")
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"),
                       F.xxhash64(docs["text"]).alias("key"))
    joined = rows.join(drops, F.col("id").eqNullSafe(F.col("row_id")) & (F.col("key") == F.col("row_key")),
                       "left")
    rest = let(F.split("row.text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(positions(F.size(lines)), F.col("dropped")), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(rest)
    edited = joined.select("row", "dropped", text.alias("new_text")) \
        .where(F.col("dropped").isNull() | F.col("new_text").rlike(r"[^\x20\x09-\x0D]"))
    return edited.select(*[F.col("new_text").alias(c) if c == "text" else F.col("row")[c].alias(c)
                           for c in docs.columns])
