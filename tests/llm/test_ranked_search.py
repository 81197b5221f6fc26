import math
import re
from collections import Counter

from regnet.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def every_score(documents, items, k):
    """All documents scored for all items, without lists or bounds."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)]
    n_all, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    ranked = {}
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 75 + 25 * c.total() * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        ranked[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]
    return {key: value for key, value in ranked.items() if value}


def found(df, item="item_id"):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r[item], r["rank"])):
        out.setdefault(r[item], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(out[r[item]])
    return out


def test_ranks_equal_scoring_every_document(spark, sf001):
    documents, items = (queries.table(spark, sf001, name).collect() for name in ("documents", "benchmark"))
    expected = every_score([(r.doc_id, r.text) for r in documents], [(r.item_id, r.text) for r in items], 20)
    assert found(queries.documents_like_benchmark(spark, sf001)) == expected


def test_many_small_blocks_give_the_same_ranks(spark, sf001, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 90)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 1)
    documents, items = (queries.table(spark, sf001, name) for name in ("documents", "benchmark"))
    expected = every_score([(r.doc_id, r.text) for r in documents.collect()],
                           [(r.item_id, r.text) for r in items.collect()], 3)
    assert found(ranked_search.rank_documents(documents, items, k=3)) == expected


def test_odd_texts_ties_and_clashing_columns(spark):
    # made up for this test
    texts = [(1, "Red fox"), (2, None), (3, ""), (4, "red FOX"), (5, "... --"), (6, "ÄRGER über Öl, ärger"),
             (7, "blue " * 30_000 + "fox"), (8, "plain words only"), (9, "red fox"), (9, "red fox"), (None, "red fox")]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, term string, block int")
    items = [(1, "fox fox red"), (2, None), (3, "ÄRGER ärger"), (4, "unheard"), (5, "FOX")]
    asked = spark.createDataFrame([(i, t, 0) for i, t in items + items[:1]], "item_id long, text string, rank int")
    expected = every_score([t for t in texts if t[0] is not None], items, 4)
    assert set(expected) == {1, 3, 5} and [d for d, _ in expected[1]] == [1, 4, 9, 9]
    assert found(ranked_search.rank_documents(documents, asked, k=4)) == expected


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox")], "item_id long, text string")
    assert ranked_search.rank_documents(documents, items).count() == 0
    assert ranked_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"),
                                        documents.withColumnRenamed("doc_id", "item_id")).count() == 0
