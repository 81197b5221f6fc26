"""Ranked lexical search by best positions in impact lists.

Documents are dealt into blocks. In a block every search term has a list of its documents by
falling impact. The lists of a query's terms are read in step. A document met in one list is
looked up in all others, so its whole score and its positions there are known at once. A list's
best position is the end of its unbroken run of known positions. No document still unknown can
score more than the impacts at the best positions add up to; once that sum is below the k-th
score, the block's answer is complete.

Impacts are whole numbers, so scores are exact and do not depend on the order of addition.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnet.llm.blocks import answer_from_blocks
from regnet.llm.staging import staged
from regnet.operators.ordering import top_n_per_group

# Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII, here as the
# bytes of UTF-8, which bytes.lower() lower-cases for A-Z only.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BLOCK_DOCUMENTS = 8192
FIRST_DEPTH = 32
OUTPUT_ROWS = 200_000
WHOLE_TEXT = -1


def term_counts(texts: DataFrame, id_column: str) -> DataFrame:
    """``(row, id, total, term, times)``: how often each text holds each of its ``total`` terms.

    A text with terms also has one row for the empty term, which stands for the whole text.
    ``row`` tells texts apart that share an id.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = batch["row"].to_numpy(), batch["id"].to_numpy(zero_copy_only=False)
            terms, times, sizes, totals, first = [], [], [], [], 0
            for at, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                found = Counter(TERM.findall((text or b"").lower()))
                totals.append(found.total())
                if found:
                    found[b""] = found.total()
                terms += found.keys()
                times += found.values()
                sizes.append(len(found))
                if len(terms) >= OUTPUT_ROWS or at + 1 == len(rows):
                    of = np.repeat(np.arange(first, at + 1), sizes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[of]), pa.array(ids[of]), pa.array(np.repeat(totals, sizes), pa.int64()),
                         pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())],
                        ["row", "id", "total", "term", "times"])
                    terms, times, sizes, totals, first = [], [], [], [], at + 1

    return (texts.filter(F.col(id_column).isNotNull())
            .select(F.monotonically_increasing_id().alias("row"),
                    F.col(id_column).cast("long").alias("id"), "text")
            .mapInArrow(count, "row long, id long, total long, term string, times long"))


class ImpactLists:
    """The postings of one block: by term with falling impact, and by document."""

    def __init__(self, postings: pa.Table):
        rows, terms, impacts = (postings[c].to_numpy() for c in ("doc_row", "term", "impact"))
        order = np.lexsort((-impacts, terms))
        self.impacts = impacts[order]
        known, starts = np.unique(terms[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        self.lists = {term: (i, start, end) for i, (term, start, end)
                      in enumerate(zip(known.tolist(), starts.tolist(), ends.tolist()))}
        self.list_of = np.repeat(np.arange(len(known)), ends - starts)
        _, first, self.documents = np.unique(rows[order], return_index=True, return_inverse=True)
        self.ids = postings["doc_id"].to_numpy()[order][first]
        self.by_document = np.argsort(self.documents, kind="stable")
        self.document_starts = np.searchsorted(self.documents[self.by_document],
                                               np.arange(len(self.ids) + 1))

    def postings_of(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All postings of some documents, and where each document's postings begin."""
        starts = self.document_starts[documents]
        sizes = self.document_starts[documents + 1] - starts
        begins = np.cumsum(sizes) - sizes
        return self.by_document[np.arange(sizes.sum()) + np.repeat(starts - begins, sizes)], begins

    def best(self, weights: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` documents with the highest scores above 0."""
        lists = [(*self.lists[term], weight) for term, weight in weights.items()
                 if weight > 0 and term in self.lists]
        weight_of = np.zeros(len(self.lists), dtype=np.int64)
        for i, _, _, weight in lists:
            weight_of[i] = weight
        seen = np.zeros(len(self.impacts), dtype=bool)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        unbroken = [start for _, start, _, _ in lists]
        done, depth = 0, FIRST_DEPTH
        while lists:
            met = np.unique(np.concatenate([self.documents[min(start + done, end):min(start + depth, end)]
                                            for _, start, end, _ in lists]))
            met = met[scores[met] == 0]
            if len(met):
                postings, begins = self.postings_of(met)
                seen[postings] = True
                scores[met] = np.add.reduceat(
                    weight_of[self.list_of[postings]] * self.impacts[postings], begins)
            limit = 0
            for at, (_, start, end, weight) in enumerate(lists):
                ahead = seen[unbroken[at]:end]
                gap = int(ahead.argmin()) if len(ahead) else 0
                unbroken[at] = end if not len(ahead) or ahead[gap] else unbroken[at] + gap
                if unbroken[at] < end:
                    limit += weight * int(self.impacts[unbroken[at] - 1])
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            if limit == 0 or limit < kth:
                break
            done, depth = depth, 2 * depth
        found = np.flatnonzero(scores)
        found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[found], scores[found]


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20,
                   doc_id: str = "doc_id", query_id: str = "item_id") -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best documents for each query text.

    A term found in ``df`` of ``N`` documents weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``.
    In a document with ``n`` of all ``L`` terms, ``tf`` occurrences of it have the impact
    ``10^9 tf div (1000 tf + 12 m)`` with ``m = 75 + 25 n N div L``. A score is the sum of weight
    times impact over the query's terms, repeats included. Only scores above 0 are ranked;
    equal scores stand by rising document id.

    Rows without an id, and texts that are null or have no terms, take no part. A repeated
    document is ranked as often as it stands in the table; a repeated query is answered once
    for each different text. Other columns are ignored.
    """
    spark = documents.sparkSession
    asked = staged(term_counts(queries.select(query_id, "text").distinct(), query_id), "query-terms")
    terms = asked.filter("term != ''").select("term").distinct().select(
        "term", F.monotonically_increasing_id().alias("number"))
    whole_text = spark.range(1).select(F.lit("").alias("term"), F.lit(WHOLE_TEXT).cast("long").alias("number"))
    vocabulary = staged(terms.unionByName(whole_text), "vocabulary")
    counted = staged(term_counts(documents, doc_id).join(vocabulary, "term").drop("term"), "postings")
    texts, postings = counted.filter(F.col("number") == WHOLE_TEXT), counted.filter(F.col("number") != WHOLE_TEXT)

    size = texts.agg(F.count("*").alias("documents"), F.sum("times").alias("terms")).first()
    n_documents, n_terms = size["documents"], size["terms"] or 1
    n_blocks = -(-n_documents // BLOCK_DOCUMENTS) or 1
    m = F.expr(f"75 + (25 * total * {n_documents}L) div {n_terms}L")
    impacts = postings.withColumn("m", m).select(
        F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int").alias("block"),
        F.col("row").alias("doc_row"), F.col("id").alias("doc_id"), F.col("number").alias("term"),
        F.expr("(1000000000 * times) div (1000 * times + 12 * m)").alias("impact"))

    frequency = postings.groupBy("number").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("df") + 1))) * F.col("times")
    weighted = (asked.join(vocabulary, "term").join(frequency, "number")
                .groupBy(F.col("row").alias("query"), F.col("id").alias(query_id))
                .agg(F.map_from_entries(F.collect_list(F.struct("number", weight))).alias("weights")))
    questions = weighted.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "query",
        F.map_keys("weights").alias("terms"), F.map_values("weights").alias("weights"))

    def answer(lists: ImpactLists, asked_here: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for query, terms, weights in zip(*(asked_here[c].to_pylist() for c in ("query", "terms", "weights"))):
            ids, scores = lists.best(dict(zip(terms, weights)), k)
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(ids), pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(scores, pa.int64())], ["query", "doc_id", "score"])

    found = answer_from_blocks(impacts, questions, ImpactLists, answer, "query long, doc_id long, score long")
    ranked = top_n_per_group(found, ["query"], [F.desc("score"), F.asc("doc_id")], k, salt_column="doc_id")
    return ranked.join(weighted.select("query", query_id), "query").select(query_id, "rank", "doc_id", "score")
