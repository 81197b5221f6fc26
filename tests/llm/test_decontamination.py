import random

from regnet.llm import decontamination as dc
from regnet.llm import queries


def lowest_distance(item, window):
    """Edit distance to the best part of ``window`` by the full table."""
    row = [0] * (len(window) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(window, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_full_table():
    draw = random.Random(1)
    for _ in range(400):
        item = [draw.choice("abcd") for _ in range(draw.randint(1, 90))]
        window = [draw.choice("abcd") for _ in range(draw.randint(0, 120))]
        if draw.random() < 0.5:
            window[5:5] = item[:40]
        assert dc.best_match(item, window)[0] == lowest_distance(item, window)


def test_edited_passages_are_found_and_others_left_alone(spark):
    draw = random.Random(2)
    items = [(i, " ".join(f"w{draw.randint(0, 3000)}" for _ in range(draw.randint(8, 70)))) for i in range(60)]
    rows, expected = [], set()
    for i in range(300):
        item_id, text = items[i % 60]
        words = text.split()
        budget = len(words) // 8
        edits = draw.randint(0, budget + 3)
        for _ in range(edits):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(0, 1)] = [f"x{draw.randint(0, 99)}"][:draw.randint(0, 1)]
        body = [f"f{draw.randint(0, 3000)}" for _ in range(60)] + words + [f"f{draw.randint(0, 3000)}" for _ in range(60)]
        if lowest_distance(text.split(), body) <= budget:
            expected.add((i, item_id))
        rows.append((i, ", ".join(body).upper()))
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as errors")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = dc.find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = dc.without_leaks(table, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(300)) - {d for d, _ in expected}
    assert kept.columns == table.columns


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(1, None), (2, ""), (3, f"zero {item}"), (3, f"zero {item}"), (None, item), (4, "the"),
                                  (5, "x " * 300_000 + item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "the"), (3, None), (4, ""), (None, "x " * 20)],
                                      "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.errors) for r in dc.find_leaks(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted([(3, 1, 0), (3, 1, 0), (5, 1, 0), (None, 1, 0), (4, 2, 0), (5, None, 0)], key=str)
    assert dc.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert dc.without_leaks(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "Then: what is the capital of Peru? Lima."), (2, "What was the capital of Peru?"),
                                  (3, "whatever is the capital of Perugia")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "What is the capital of Peru?")], "item_id long, text string")
    found = dc.find_leaks(docs, benchmark).select("doc_id", "item_id", "errors", "first_word", "last_word").collect()
    assert [tuple(r) for r in found] == [(1, 7, 0, 1, 6)]
    assert sorted(r.doc_id for r in dc.without_leaks(docs, benchmark).collect()) == [2, 3]


def test_whole_items_in_documents(spark, sf001):
    docs = {r.doc_id: " ".join(dc.tokens(r.text)) for r in queries.table(spark, sf001, "documents").collect()}
    items = {r.item_id: " ".join(dc.tokens(r.text)) for r in queries.table(spark, sf001, "benchmark").collect()}
    exact = {(d, i) for i, item in items.items() for d, text in docs.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf001).collect()}
    assert exact and exact <= found
