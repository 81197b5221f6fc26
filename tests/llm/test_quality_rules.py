import re
from collections import Counter

from pyspark.sql import functions as F

from regnet.llm import quality_rules as qr
from regnet.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated), failed)


def compare(table):
    rows = table.select("doc_id", "text").collect()
    found = qr.judge_quality(table).collect()
    assert sorted(((r.doc_id, *counts(r.text)) for r in rows), key=str) == sorted((tuple(r)[:-1] for r in found), key=str)
    assert not any(r.kept and r.base_failed for r in found)


def test_counts_match_restatement_on_documents(spark, sf001):
    compare(queries.table(spark, sf001, "documents"))


def test_odd_texts(spark):
    once = "one two three four five six seven eight"
    rows = [(1, None), (2, ""), (3, " \n \n"), (4, "a " * 5000), (5, f"{once} nine {once}"), (6, f"{once} {once}"),
            (7, f"{once}\n{once}\n\n{once} "), (8, "é ü 😀 ###"), (None, once), (5, f"{once} nine {once}"),
            (9, " ".join(f"w{i % 40_000}" for i in range(100_000))), (10, "a b a b a b a b a b c a b a b a b a b d")]
    compare(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as m", "2 as n_words"))
    compare(spark.createDataFrame([], "doc_id long, text string"))


def test_rules_tell_good_from_poor_documents(spark, sf001):
    judged = qr.judge_quality(queries.table(spark, sf001, "documents")).where("not base_failed")
    labels = queries.table(spark, sf001, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = judged.join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert all(good)
    assert sum(poor) <= 0.3 * len(poor)


def test_filter_keeps_columns(spark):
    text = "The first of the lines is here and it has enough of the common words to pass as prose for a reader."
    rows = spark.createDataFrame([(1, text, "x"), (2, "too short", None)], "doc_id long, text string, m string")
    assert qr.good_documents(rows).collect() == [(1, text, "x")]


def test_prose_of_many_languages_is_kept(spark):
    texts = [
        "Река течёт мимо старой мельницы, под мостом и дальше к морю, где лодки ждут прилива и ветра с берега.",
        "Il fiume scorre accanto al vecchio mulino, sotto il ponte e verso il mare, dove le barche non partono che di notte.",
        "Rzeka płynie obok starego młyna, pod mostem i dalej do morza, gdzie łodzie czekają na przypływ, ale nie na wiatr.",
        "Joki virtaa vanhan myllyn ohi, sillan alta ja kohti merta, missä veneet odottavat vuorovettä, mutta ei tuulta.",
        "Ο ποταμός περνά δίπλα από τον παλιό μύλο, κάτω από τη γέφυρα και φτάνει στη θάλασσα όπου περιμένουν οι βάρκες.",
    ]
    # Numbered words keep the sentences apart, so that nothing counts as repeated.
    rows = [(i, " ".join(f"{text} {n}" if n % 2 else " ".join(reversed(text.split())) + f" {n}" for n in range(2)) + " " + " ".join(
        text.split()[::2] + text.split()[1::2])) for i, text in enumerate(texts)]
    noise = " ".join(f"xq{n}zk" for n in range(60))
    judged = qr.judge_quality(spark.createDataFrame([*rows, (99, noise)], "doc_id long, text string")).collect()
    assert all(r.n_words >= 50 for r in judged)
    assert {r.doc_id for r in judged if r.kept} == set(range(len(texts)))
