import random
import re
from difflib import SequenceMatcher

import duckdb
import pandas as pd

from regnet.llm import groups
from regnet.llm import line_dedup as ld
from regnet.llm import queries

LONG = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))


def _alike(match, line):
    match.set_seq1(line.split())
    return match.real_quick_ratio() > 0.75 and match.quick_ratio() > 0.75 and match.ratio() > 0.75


def test_one_occurrence_stays(spark):
    near = LONG.replace("wordcb ", "wordcbs ")
    other = " ".join(reversed(LONG.split()))
    rows = [
        (1, f"{LONG}\nshort line\nown first line of this text"), (2, f"short line\n{near}\nown second line of that text"),
        (3, f"{LONG}."), (4, other), (5, None), (6, ""), (7, "\n \n"), (8, "The same rule, line 7 of 9\nx"),
        (9, "the SAME rule; line 3 of 4\nx\n\ny"), (10, "five words that come twice\nfive words that come twice"),
        (11, "a row that repeats in full"), (11, "a row that repeats in full"), (None, "one line without any id"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id as at", "text", "doc_id", "1 as id", "'k' as dropped")
    result = ld.without_repeated_lines(table)
    assert result.columns == table.columns
    texts = {(r.doc_id, r.text) for r in result.collect()}
    assert texts == {
        (1, rows[0][1]), (2, "short line\nown second line of that text"), (4, other), (5, None), (6, ""), (7, "\n \n"),
        (8, rows[7][1]), (9, "x\n\ny"), (10, "five words that come twice"), (11, "a row that repeats in full"),
        (None, "one line without any id")}
    assert result.where("doc_id = 11").count() == 2
    assert ld.without_repeated_lines(table.limit(0)).count() == 0


def test_simhash_counts_each_bit(spark):
    lines = ["one two three", LONG, "a " * 200_000 + "b", "x"]
    words = {word for line in lines for word in line.split()}
    hash_of = dict(spark.createDataFrame([(w,) for w in words], "w string").selectExpr("w", "xxhash64(w)").collect())
    row = spark.createDataFrame([(line.strip(),) for line in lines], "line string").select(
        ld.simhash(queries.F.col("line")).alias("sim"),
        queries.F.expr("split(line, ' ')").alias("h")).collect()
    for sim, words in row:
        telling = [word for word in words if len(word) > 3] or words
        hashes = [hash_of[word] for word in telling]
        for bit in range(64):
            ones = sum(h >> bit & 1 for h in hashes)
            assert (sim >> bit & 1) == (2 * ones > len(hashes))


def test_no_exact_repeats_remain_in_documents(spark, sf001):
    def normal(line):
        return " ".join(re.sub(r"[\W\d_]+", " ", line.lower()).split())

    before = queries.table(spark, sf001, "documents").collect()
    after = queries.documents_without_repeated_lines(spark, sf001).collect()
    lines = [normal(line) for r in after for line in r.text.split("\n") if len(normal(line).split()) >= 5]
    assert len(lines) == len(set(lines))
    # Every line that ever occurred is still there, or a close variant of it is.
    there = {normal(line) for r in before for line in r.text.split("\n") if len(normal(line).split()) >= 5}
    assert set(lines) <= there
    for gone in there - set(lines):
        match = SequenceMatcher(None, b=gone.split())
        assert any(0.9 * len(gone) <= len(line) <= len(gone) / 0.9 and _alike(match, line) for line in there - {gone})


def test_most_nearly_equal_lines_are_found(spark, sf001):
    """Of all pairs of different lines with at least 90% edit similarity, few keep both lines."""
    docs = queries.table(spark, sf001, "documents")

    def lines(df):
        found = df.select(queries.F.explode(queries.F.split("text", "\n")).alias("line"))
        return {r.line for r in found.select(ld.normalised(queries.F.col("line")).alias("line")).distinct().collect()
                if 12 <= len(r.line) < 200}

    before, after = lines(docs), lines(queries.documents_without_repeated_lines(spark, sf001))
    letters = "etaoinsrlhdcum"
    table = pd.DataFrame({"line": sorted(before)})
    for letter in letters:
        table[letter] = table["line"].str.count(letter)
    con = duckdb.connect()
    con.register("lines", table)
    # the letters of two lines differ by at most two for each edit
    con.execute(f"""CREATE TABLE near AS SELECT a.line AS x, b.line AS y FROM lines a JOIN lines b
                    ON a.line < b.line AND 10 * abs(len(a.line) - len(b.line)) <= greatest(len(a.line), len(b.line))
                    AND {" + ".join(f"abs(a.{c} - b.{c})" for c in letters)} <= greatest(len(a.line), len(b.line)) // 5""")
    pairs = con.sql("FROM near WHERE levenshtein(x, y) <= greatest(len(x), len(y)) // 10").fetchall()
    missed = [pair for pair in pairs if after.issuperset(pair)]
    assert len(pairs) > 50 and len(missed) <= 0.1 * len(pairs)


def test_short_and_unspaced_lines(spark):
    # made up for this test
    rows = [(1, "All rights reserved\n}\nContents"), (2, "}\nall rights reserved!\nContents\nmore text here"),
            (3, "这一行没有空格但是很长很长很长"), (4, "a b\n这一行没有空格但是很长很长很长。")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in ld.without_repeated_lines(table).collect()} == {
        1: rows[0][1], 2: "}\nContents\nmore text here", 3: rows[2][1], 4: "a b"}


def test_near_copies_in_a_crowd_of_lines_with_one_beginning(spark, monkeypatch):
    """Lines that share their first half only; each has one copy, changed in the third and last quarter."""
    monkeypatch.setattr(groups, "SLICE", 50)
    draw = random.Random(5)

    def word():
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    start = [word() for _ in range(12)]         # made-up words
    rows = []
    for i in range(200):
        end = [word() for _ in range(12)]
        changed = [w[:3] + "q" + w[4:] if at in (2, 9) else w for at, w in enumerate(end)]
        rows += [(i, " ".join(start + end)), (1000 + i, " ".join(start + changed))]
    kept = ld.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))
