"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text. Measures and verdict are built-in column expressions,
so a corpus is judged in a single pass without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnet.llm.columns import SPACES, WORD, let, positions, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of languages in Latin script: English, German, French, Spanish, Italian,
# Portuguese, Dutch, Swedish, Danish, Polish, Czech, Romanian, Turkish, Finnish, Hungarian, Indonesian.
STOP_WORDS = sorted(set((
    "the of and to in is that for it with as was on be by this are from or an at not have "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine auch es "
    "le la les de des et du en un une que est pour qui dans par sur pas au plus avec "
    "el los las y del se por con no su para al lo como más o pero sus "
    "il di che non per sono della nel gli con una alla anche dei "
    "os um uma não com dos das ao pelo mais como mas foi "
    "het een van dat niet zijn voor met op aan ook maar wordt "
    "och att det som på är av för inte till har ett om "
    "og at af til ikke der han var jeg fra "
    "się nie na jest że do jak ale przez oraz dla "
    "je že na se ve který jako byl ale podle "
    "și să nu care este din pentru sau mai cu "
    "ve bir bu için ile olarak daha çok gibi değil "
    "ja on ei että oli hän mutta kun myös ovat "
    "az és hogy nem egy van volt meg csak mint "
    "yang dan di dengan untuk ini itu dari pada tidak").split()))


@dataclass(frozen=True)
class Rule:
    """Bounds of a measure, inclusive; texts under ``from_words`` words are exempt."""

    measure: str
    at_least: float = 0.0
    at_most: float = float("inf")
    from_words: int = 0


# Common values for web text: word length and symbol share as for book-like prose, at least
# a trace of function words in Latin script, few repeated lines, and not mostly capitals.
RULES = (
    Rule("word_length", 2, 15),
    Rule("symbol_ratio", at_most=0.10),
    Rule("stop_word_ratio", at_least=0.02, from_words=50),
    Rule("repeated_line_ratio", at_most=0.5),
    Rule("upper_case_ratio", at_most=0.5),
)


def repeated_words(found: Column) -> Column:
    """How many of the words lie in a window of ``WINDOW`` words that the text has twice."""
    def in_order(hashes: Column) -> Column:
        return F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(starts: Column) -> Column:
        # A repeated window adds its words up to the start of the next repeated one.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, i: F.struct((i + WINDOW).alias("end"),
                                  (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n")))["n"]

    def repeated(pairs: Column) -> Column:
        same = F.filter(positions(F.size(pairs)), lambda j: (
            F.get(pairs, j)["h"] == F.get(pairs, j - 1)["h"])
            | (F.get(pairs, j)["h"] == F.get(pairs, j + 1)["h"]))
        return F.array_sort(F.transform(same, lambda j: F.get(pairs, j)["i"]))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(in_order(hashes), repeated), covered))

    windows = F.transform(positions(F.size(found) - WINDOW + 1),
                          lambda i: F.xxhash64(F.slice(found, i + 1, F.lit(WINDOW))))
    return let(windows, count)


def measures(text: Column) -> Column:
    """Counts of one text as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    letters = F.length(text)

    def of_words(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.size(F.filter(found, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
            repeated_words(found).cast("long").alias("n_repeat_words"))

    return F.struct(
        let(words(text), of_words).alias("w"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (letters - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), (
            F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_upper"),
        F.length(F.regexp_replace(text, r"\P{IsLatin}+", "")).alias("n_latin"))


def verdict(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where the measures ``m`` keep every rule."""
    values = {
        "word_length": m["word_chars"] / m["w"]["n_words"],
        "symbol_ratio": m["n_symbols"] / m["word_chars"],
        # The lists say nothing about texts in other scripts.
        "stop_word_ratio": F.when(2 * m["n_latin"] < m["word_chars"], 1.0).otherwise(
            m["w"]["n_stop_words"] / m["w"]["n_words"]),
        "repeated_line_ratio": m["lines"]["repeated"] / m["lines"]["all"],
        "upper_case_ratio": m["n_upper"] / m["word_chars"],
    }
    passed = F.lit(True)
    for rule in rules:
        passed &= (m["w"]["n_words"] < rule.from_words) | values[rule.measure].between(
            rule.at_least, rule.at_most)
    return F.when(m["w"]["n_words"] > 0, passed).otherwise(False)


def base_failed(m: Column, min_words: int, repeat_percent: int) -> Column:
    n = m["w"]["n_words"]
    return (n < min_words) | (100 * m["w"]["n_repeat_words"] > repeat_percent * n)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                  repeat_percent: int = 30) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``.

    A text is kept when it has ``min_words`` words, at most ``repeat_percent`` of them in
    repeated passages, and keeps all ``rules``. Null and blank texts have no words and are
    rejected. Repeated rows are judged each. Other columns are ignored.
    """
    m = F.col("m")
    failed = base_failed(m, min_words, repeat_percent)
    return docs.select("doc_id", measures(F.col("text")).alias("m")).select(
        "doc_id", "m.w.n_words", "m.word_chars", "m.n_symbols",
        F.col("m.lines.repeated").alias("n_dup_lines"), "m.w.n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(m, rules)).alias("kept"))


def good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                   repeat_percent: int = 30) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    m = F.col("m")
    return docs.select(F.struct("*").alias("row"), measures(docs["text"]).alias("m")) \
        .where(~base_failed(m, min_words, repeat_percent) & verdict(m, rules)).select("row.*")
