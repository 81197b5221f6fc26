"""Exact top-k search by inner product with M-trees.

Vectors get one more component that makes all of them equally long. The closest vectors by
Euclidean distance are then those with the highest inner product, so a metric tree can find them.

A tree consists of pages of entries. An entry is a vector, or points to a page below with the
greatest distance of anything in it (its radius); either keeps its distance to the page's own
centre. A search always opens the page that can hold the closest vector. From the distance between
query and centre and the stored distances, the triangle inequality rules out most other entries
without computing theirs.

The table is split into trees by the nearest of at most ``MAX_REGIONS`` rows, which are drawn by hash
and fitted before every row is indexed; a region with many rows is split further. Each query first
searches one tree of its nearest region. The score found there rules out whole regions for the
second search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnet.llm.blocks import answer_from_blocks
from regnet.llm.staging import staged
from regnet.llm.vectors import as_matrix, whole_vectors
from regnet.operators.ordering import top_n_per_group

MAX_REGIONS = 1024
TREE_ROWS = 4096
PAGE_ENTRIES = 128
ENTRY = ("tree long, page int, below int, vec_id long, entry array<long>, centre_distance double, "
         "radius double")
# Distances come from whole numbers by square roots; this part of their size covers the rounding.
ROUNDING = 1e-6
# Whole numbers below this are exact in floating point.
EXACT = 2.0 ** 52


def products(vectors: np.ndarray, other: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of whole-number vectors, none of which has a square length above
    ``longest``; in floating point, which is faster, where that is exact too."""
    if longest < EXACT:
        return vectors.astype(float, copy=False) @ other.astype(float, copy=False)
    return vectors @ other


def distances(scores: np.ndarray, lengths: np.ndarray, others: np.ndarray | float,
              longest: float) -> np.ndarray:
    """Distances between rows after the lengthening component, from their inner products."""
    added = np.sqrt(np.maximum(longest - lengths, 0) * np.maximum(longest - others, 0))
    return np.sqrt(np.maximum(2 * (longest - scores - added), 0))


def pack_tree(tree: int, ids: np.ndarray, vectors: np.ndarray, longest: float) -> pd.DataFrame:
    """The entries of one tree, built from the leaves up; page 0 is its root."""
    level = {"below": np.full(len(ids), -1), "vec_id": ids, "radius": np.zeros(len(ids)), "at": np.arange(len(ids))}
    lengths = (vectors.astype(float) ** 2).sum(axis=1)
    pages, made = [], 1
    while len(level["at"]) > PAGE_ENTRIES:
        at = level["at"]
        centres = at[::PAGE_ENTRIES // 2]
        to_centres = distances(products(vectors[at], vectors[centres].T, longest),
                               lengths[at][:, None], lengths[centres][None, :], longest)
        nearest = to_centres.argmin(axis=1)
        above = {"below": [], "radius": [], "at": []}
        for centre in np.unique(nearest):
            members = np.flatnonzero(nearest == centre)
            members = members[np.argsort(to_centres[members, centre], kind="stable")]
            for start in range(0, len(members), PAGE_ENTRIES):
                page = members[start:start + PAGE_ENTRIES]
                away = to_centres[page, centre]
                pages.append(pd.DataFrame({"page": made, "centre_distance": away}
                                          | {c: level[c][page] for c in level}))
                above["below"].append(made)
                above["radius"].append((away + level["radius"][page]).max())
                above["at"].append(centres[centre])
                made += 1
        level = {c: np.array(v) for c, v in above.items()} | {"vec_id": np.full(len(above["at"]), -1)}
    pages.append(pd.DataFrame({"page": 0, "centre_distance": np.nan} | level))
    entries = pd.concat(pages, ignore_index=True)
    entries["entry"] = list(vectors[entries.pop("at")])
    return entries.assign(tree=tree)[[c.split()[0] for c in ENTRY.split(", ")]]


class Tree:
    """The pages of one tree, ready for searches."""

    def __init__(self, entries: pa.Table, longest: float):
        order = np.argsort(entries["page"].to_numpy(), kind="stable")
        vectors = as_matrix(entries["entry"])[order]
        if longest < EXACT:
            vectors = vectors.astype(float)
        columns = [entries[c].to_numpy()[order] for c in ("below", "vec_id", "centre_distance", "radius")]
        _, starts = np.unique(entries["page"].to_numpy()[order], return_index=True)
        ends = [*starts[1:], len(order)]
        self.pages = [(vectors[s:e], *(c[s:e] for c in columns)) for s, e in zip(starts, ends)]
        self.longest = longest

    def search(self, own_id: int, query: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
        """``(score, -id)`` of the ``k`` best entries, without those below the score ``floor``."""
        query_length = float((query.astype(float) ** 2).sum())
        query = query[:self.pages[0][0].shape[1]]
        slack = ROUNDING * (np.sqrt(self.longest) + np.sqrt(query_length))

        def reach(score):
            if score is None:
                return np.inf
            return np.sqrt(max(query_length + self.longest - 2 * score, 0)) + slack

        best, within = [], reach(floor)
        waiting = [(0.0, 0, None)]
        while waiting:
            nearest, page, to_centre = heapq.heappop(waiting)
            if nearest > within:
                break
            vectors, below, ids, centre_distance, radius = self.pages[page]
            if to_centre is not None:
                near = np.abs(to_centre - centre_distance) - radius <= within
                if not near.any():
                    continue
                if not near.all():
                    vectors, below, ids, radius = vectors[near], below[near], ids[near], radius[near]
            scores = products(vectors, query, self.longest)
            if below[0] < 0:
                least = best[0][0] if len(best) == k else floor
                if least is not None:
                    wanted = scores >= least
                    scores, ids = scores[wanted], ids[wanted]
                for score, vec_id in zip(map(int, scores), ids.tolist()):
                    if vec_id != own_id:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -vec_id))
                if len(best) == k:
                    within = reach(best[0][0])
            else:
                away = np.sqrt(np.maximum(query_length + self.longest - 2.0 * scores, 0))
                for nearest, page, distance in zip((away - radius).tolist(), below.tolist(), away.tolist()):
                    if nearest <= within:
                        heapq.heappush(waiting, (nearest, page, distance))
        return best


def search_trees(entries: DataFrame, questions: DataFrame, k: int, longest: float) -> DataFrame:
    """``(query_id, vec_id, score)``: the best entries of each tree for each question to it."""
    def answer(tree: Tree, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [(own_id, -minus_id, score) for own_id, query, floor in zip(
                     asked["query_id"].to_pylist(), as_matrix(asked["query"], tree.pages[0][0].shape[1]), asked["floor"].to_pylist())
                 for score, minus_id in tree.search(own_id, query, k, floor)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                             ["query_id", "vec_id", "score"])

    return answer_from_blocks(entries.withColumnRenamed("tree", "block"), questions,
                              lambda rows: Tree(rows, longest), answer, "query_id long, vec_id long, score long")


def top_products(embeddings: DataFrame, query_rows: DataFrame, k: int = 10, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` rows of ``embeddings`` with the
    highest inner product, equal scores by rising id, without rows that have the query's own id.

    Components ``c`` count as ``floor(1024 * c)``; scores are exact while they fit 64 bits.
    Rows without an id or a vector, and vectors with a null or non-finite component, take no part.
    A repeated row is found as often as it stands in the table; of queries with one id, the one
    with the smallest vector is asked. Shorter vectors end in zeros. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    queries = whole_vectors(query_rows, id_column, vector_column).groupBy(F.col("vec_id").alias("query_id")) \
        .agg(F.min("vec").alias("query"))
    vectors = whole_vectors(embeddings, id_column, vector_column)

    def square(vector):
        return F.aggregate(vector, F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double"))

    size = vectors.agg(F.count("*").alias("n"), F.max(square("vec")).alias("longest"),
                       F.max(F.size("vec")).alias("width")).first()
    if not size["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = max(size["longest"], queries.agg(F.max(square("query"))).first()[0] or 0.0)
    width = size["width"]
    n_regions = min(MAX_REGIONS, -(-size["n"] // TREE_ROWS))
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vec").limit(n_regions).toArrow()
    centres = as_matrix(drawn["vec"], width)
    centre_lengths = (centres.astype(float) ** 2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch["vec"], width)
            away = distances(products(rows, centres.T, longest), (rows.astype(float) ** 2).sum(axis=1)[:, None],
                             centre_lengths[None, :], longest)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vec"], pa.array(away.argmin(axis=1), pa.int32()),
                 pa.array(away.min(axis=1))], ["vec_id", "vec", "region", "away"])

    members = staged(vectors.mapInArrow(assign, "vec_id long, vec array<long>, region int, away double")
                     .withColumn("row", F.monotonically_increasing_id()), "vector-regions")
    regions = {r["region"]: r for r in members.groupBy("region").agg(
        F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    filled = np.array(sorted(regions))
    radius = np.array([regions[r]["radius"] for r in filled])
    n_trees = np.array([-(-regions[r]["n"] // TREE_ROWS) for r in filled])
    first_tree = np.cumsum(n_trees) - n_trees
    of_region = spark.createDataFrame(
        [(int(r), int(first), int(n)) for r, first, n in zip(filled, first_tree, n_trees)],
        "region int, first long, trees long")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pack_tree(key[0], rows["vec_id"].to_numpy(), as_matrix(pa.array(rows["vec"]), width), longest)

    tree = F.col("first") + F.pmod("row", "trees")
    entries = staged(members.join(of_region, "region").select(tree.alias("tree"), "vec_id", "vec")
                     .groupBy("tree").applyInPandas(pack, ENTRY), "vector-trees")

    def to_trees(rest: bool):
        """Sends each query to one tree of its nearest region, or to all others within reach."""
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = as_matrix(batch["query"], width)[:, :width]
                lengths = (rows.astype(float) ** 2).sum(axis=1)
                scores = products(rows, centres[filled].T, longest)
                away = np.sqrt(np.maximum(lengths[:, None] + longest - 2.0 * scores, 0))
                home = away.argmin(axis=1)
                asked, trees = np.arange(len(rows)), first_tree[home]
                if rest:
                    floors = batch["floor"].to_numpy(zero_copy_only=False).astype(float)
                    reach = np.sqrt(np.maximum(lengths + longest - 2 * floors, 0))
                    slack = ROUNDING * (np.sqrt(lengths) + np.sqrt(longest))
                    near = ~(away - radius > (reach + slack)[:, None])
                    asked, region = np.nonzero(near)
                    copies = n_trees[region]
                    trees = np.repeat(first_tree[region] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                    asked = np.repeat(asked, copies)
                    other = trees != first_tree[home][asked]
                    asked, trees = asked[other], trees[other]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trees, pa.int64()), *(batch[c].take(pa.array(asked)) for c in ("query_id", "query", "floor"))],
                    ["block", "query_id", "query", "floor"])
        return send

    question = "block long, query_id long, query array<long>, floor long"
    home = staged(search_trees(entries, queries.withColumn("floor", F.lit(None).cast("long"))
                               .mapInArrow(to_trees(rest=False), question), k, longest), "nearest-trees")
    floors = home.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")) \
        .filter(F.col("n") == k).drop("n")
    others = search_trees(entries, queries.join(floors, "query_id", "left")
                          .mapInArrow(to_trees(rest=True), question), k, longest)
    return top_n_per_group(home.unionByName(others), ["query_id"], [F.desc("score"), F.asc("vec_id")], k,
                           salt_column="vec_id").select("query_id", "rank", "vec_id", "score")
