import re
from collections import Counter, defaultdict

import pytest

from regnet.llm import queries
from regnet.llm import source_mixing as sm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes, weights=(5, 2, 1), budget=1.5, repeats=2):
    """Share the budget by weight; hand on what full sources can't take until none is over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, budget * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > repeats * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = repeats * sizes[s]
            left -= full[s]


def check(spark, table):
    texts = table.select("doc_id", "source", "text").collect()
    sizes = Counter()
    longest = defaultdict(int)
    for r in texts:
        n = len(WORD.findall(r.text or ""))
        sizes[r.source] += n
        longest[r.source] = max(longest[r.source], n)
    expected = targets(sizes)
    rows = sm.mix_sources(table, [5, 2, 1]).selectExpr(
        "doc_id", "source", "size", "source_size", "target", "size * size(finishes) as taken").collect()
    assert len(rows) == len(texts)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert r.taken <= 2 * r.size
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 2 * longest[source]
    assert sum(taken.values()) <= 1.5 * sum(sizes.values()) + 1e-6
    return sorted(rows, key=str)


def test_documents_meet_their_targets_again_and_again(spark, sf001):
    table = queries.table(spark, sf001, "documents")
    assert check(spark, table) == check(spark, table.repartition(7))


def test_hot_small_and_odd_sources(spark):
    rows = [(i, "hot", f"w{i} " * (i % 30)) for i in range(600)] + \
        [(1000 + i, f"s{i % 9}", "a b c d " * (i % 5)) for i in range(300)] + \
        [(2000, None, "x y z"), (2000, None, "x y z"), (None, "s1", "p q"), (2001, "s2", None), (2002, "void", ""),
         (2003, "void", None), (2004, "B", "one"), (2005, "Ä", "two")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    check(spark, table.selectExpr("*", "1 as size", "2 as target", "3 as draw"))


def test_mix_holds_all_columns_in_proportion_from_the_start(spark):
    rows = [(i, "ab"[i % 2], "w " * 10, i) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, finish int")
    mix = sm.mixed_documents(table, [3.0, 1.0], budget=0.5).collect()
    assert len(mix) == 1000 and mix[0].__fields__ == ["doc_id", "source", "text", "finish"]
    for part in (mix[:200], mix[400:600], mix[-200:]):
        assert 145 <= sum(r.source == "a" for r in part) <= 155
    again = sm.mixed_documents(table.where("doc_id < 3"), [1.0], budget=2.0).collect()
    assert sorted(r.doc_id for r in again) == [0, 0, 1, 1, 2, 2]
    assert sm.mixed_documents(table.limit(0), [1.0]).count() == 0


def test_rows_that_differ_in_their_source_only(spark):
    rows = [(1, "a", "x y z"), (1, "b", "x y z"), (1, None, "x y z"), (None, "a", "x"), (None, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = sm.mixed_documents(table, [1.0], budget=2.0).collect()
    assert Counter(map(tuple, mix)) == Counter(rows * 2)


def test_end_of_mix_in_large_tables(spark, monkeypatch):
    # Small steps make the search for the end go through several spans.
    monkeypatch.setattr(sm, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(sm, "STEPS", 4)
    rows = [(i, "abc"[i % 3], "w " * (i % 7)) for i in range(3000)]
    check(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"))
