"""Benchmark passages in documents, also with small edits.

Texts are compared as word sequences. A benchmark item may differ by a number of word edits
that depends on its length. Cut into one piece more than that number, it keeps at least one
piece intact in any such copy, so exact hits of pieces find every place where a copy can be.
There the edit distance decides, computed for the whole item with one bit per word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+")
BLOCK_CHARS = 32_000_000
LEAKS = "doc_id long, text_key long, item_id long, errors int, first_word int, last_word int"


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


def error_budget(n_words: int, words_per_error: int) -> int:
    return n_words // words_per_error


def pieces(item: list[str], errors: int) -> Iterator[tuple[int, list[str]]]:
    """``errors + 1`` consecutive parts of nearly equal length, each with its offset."""
    edges = [i * len(item) // (errors + 1) for i in range(errors + 2)]
    for begin, end in zip(edges, edges[1:]):
        yield begin, item[begin:end]


def best_match(item: list[str], window: list[str]) -> tuple[int, int]:
    """Lowest edit distance of ``item`` to any part of ``window``, and where that part ends.

    Bit-parallel: bit i of the two vectors says whether the distance rises or falls from
    item word i to the next, so a window word costs a few operations on integers.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls = full, 0
    distance = best = len(item)
    end = 0
    for at, word in enumerate(window, 1):
        match = masks.get(word, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        up = (falls | ~(diagonal | rises)) & full
        down = rises & diagonal
        distance += bool(up & top) - bool(down & top)
        if distance < best:
            best, end = distance, at
        up, down = up << 1, down << 1
        rises = (down | ~(diagonal | up)) & full
        falls = up & diagonal & full
    return best, end


class PassageFinder:
    """Finds the items of one block of a benchmark in texts."""

    def __init__(self, items: list[tuple[int, list[str]]], words_per_error: int):
        self.items = items
        self.errors = [error_budget(len(words), words_per_error) for _, words in items]
        places = defaultdict(list)
        for number, ((_, words), errors) in enumerate(zip(items, self.errors)):
            for offset, piece in pieces(words, errors):
                places[f" {' '.join(piece)} "].append((number, offset, len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """``(item_id, errors, first word, last word)`` of the best copy of each item."""
        words = tokens(text)
        starts: dict[int, set[int]] = defaultdict(set)
        exact: dict[int, int] = {}      # items without an error budget are found whole
        at = seen = 0
        joined = f" {' '.join(words)} "
        for end, found in self.automaton.iter(joined):
            at += joined.count(" ", seen, end)     # words completed before this position
            seen = end
            for number, offset, length in found:
                if self.errors[number]:
                    starts[number].add(at - length - offset)
                else:
                    exact.setdefault(number, at - length)
        for number, begin in exact.items():
            item_id, item = self.items[number]
            yield item_id, 0, begin, begin + len(item) - 1
        for number, begins in starts.items():
            item_id, item = self.items[number]
            budget = self.errors[number]
            best = None
            checked = -1
            for begin in sorted(begins):
                if begin <= checked:
                    continue    # the last window covers this start too
                low = max(begin - budget, 0)
                high = begin + len(item) + 2 * budget
                checked = begin + budget
                errors, end = best_match(item, words[low:high + budget])
                if errors <= budget and (best is None or errors < best[0]):
                    best = errors, max(low + end - len(item), 0), low + end - 1
            if best:
                yield (item_id, *best)


def find_leaks(docs: DataFrame, benchmark: DataFrame, words_per_error: int = 8) -> DataFrame:
    """Benchmark items found in documents: one row per row of ``docs(doc_id, text)`` and item
    of ``benchmark(item_id, text)`` that it holds.

    ``errors`` is the number of inserted, deleted or changed words, at most one per
    ``words_per_error`` words of the item; case and punctuation don't count. ``text_key`` is
    the hash of the document's text. Items too short for an error are found where a document has
    exactly their words. Null and empty texts hold nothing, and items without words are in no
    document. Repeated items are searched once each, repeated documents reported each; items
    without an id are reported without one. Other columns are ignored.

    The benchmark is read in blocks of bounded size, each searched in all documents.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_CHARS))
    slim = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    result = None
    for block in range(blocks):
        part = [(row.item_id, tokens(row.text)) for row in items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        found = _search(slim, [item for item in part if item[1]], words_per_error)
        result = found if result is None else result.union(found)
    return result


def _search(docs: DataFrame, items: list, words_per_error: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(shared.value, words_per_error) if shared.value else None
        for batch in batches:
            rows = [(doc_id, key, *leak) for doc_id, key, text in zip(
                batch["doc_id"].astype("Int64"), batch["text_key"], batch["text"])
                for leak in (finder.find(text) if finder else ())]
            frame = pd.DataFrame(rows, columns=[f.split()[0] for f in LEAKS.split(", ")])
            yield frame.astype({"doc_id": "Int64", "item_id": "Int64"})

    return docs.mapInPandas(search, LEAKS)


def without_leaks(docs: DataFrame, benchmark: DataFrame, words_per_error: int = 8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, words_per_error).select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")
