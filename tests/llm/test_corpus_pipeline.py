import random
from collections import Counter

import pytest

import corpus_pipeline
from regnet.llm import queries

COMMON = "the of and to in is that for it with as was on be by this are from".split()


def prose(seed, n=120):
    """Made-up prose that keeps the quality rules."""
    draw = random.Random(seed)
    return " ".join(draw.choice(COMMON) if draw.random() < 0.4 else f"w{draw.randint(0, 9999)}x" for _ in range(n))


def test_all_stages_on_documents(spark, sf0001):
    docs = queries.table(spark, sf0001, "documents")
    mix = corpus_pipeline.run(spark, sf0001)
    assert mix.columns == [*docs.columns, "position"]
    rows = mix.collect()
    assert rows and {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert max(Counter(r.doc_id for r in rows).values()) <= 2
    assert len({r.position for r in rows}) == len(rows)


@pytest.fixture()
def corpus(spark, scratch):
    """Clean documents of two sources, and one for each reason to leave a document out."""
    clean = [(i, prose(i), "ab"[i % 2]) for i in range(40)]
    item = prose(1000, 20)
    near = clean[0][1].split()
    near[60] = "changed"
    rows = clean + [(100, None, "a"), (101, "", None), (102, "too short", "a"), (103, clean[1][1], "a"),
                    (104, " ".join(near), "b"), (105, f"{prose(105)} {item} {prose(106)}", "a"), (39, clean[39][1], "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_clean_documents_stay_and_others_go(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).orderBy("position").collect()
    assert {r.doc_id for r in rows} == set(range(40))
    share = [sum(r.source == "a" for r in part) / len(part) for part in (rows[:20], rows[20:40])]
    assert all(0.45 <= s <= 0.9 for s in share)     # the sources take turns from the start


def test_empty_table(spark, corpus, scratch):
    empty = f"{scratch}/empty"
    for name in ("documents", "benchmark"):
        queries.table(spark, corpus, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
