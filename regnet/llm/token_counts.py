"""Token counts by greedy longest match against a word-piece vocabulary.

The vocabulary is a trie with failure links. When no longer piece continues a match, the
link leads to the node of what remains unmatched, and a count stored beside it says how many
pieces were completed on the way. One pass over the characters gives the number of pieces;
the pieces themselves are never built.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnet.llm.columns import WORD

WORD_START = "▁"   # marks the first piece of a word, as in the vocabulary files
MAX_VOCABULARY = 2_000_000


def read_pieces(path: str) -> list[str]:
    """The text pieces of a sentence-piece model file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                    or model.is_unused(i))]


class PieceCounter:
    """Length in pieces of ``WORD_START + word`` under greedy longest match.

    A character that no piece covers costs one token per UTF-8 byte.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        children: list[dict[str, int]] = [{}]
        price = [0]     # tokens when the node's string is itself one match, else 0
        # Single characters always match, so every string has a greedy division.
        singles = {c: len(c.encode()) for p in pieces for c in p}
        for piece, cost in (singles | dict.fromkeys(pieces, 1)).items():
            node = 0
            for char in piece:
                nxt = children[node].get(char)
                if nxt is None:
                    nxt = children[node][char] = len(children)
                    children.append({})
                    price.append(0)
                node = nxt
            price[node] = cost
        self.children = children
        self.link = [0] * len(children)
        self.popped = [0] * len(children)
        queue = deque((0, char, node) for char, node in children[0].items())
        while queue:
            parent, char, node = queue.popleft()
            if price[node]:
                self.popped[node] = price[node]
            else:
                rest, done = self._step(self.link[parent], char)
                self.link[node], self.popped[node] = rest, self.popped[parent] + done
            queue.extend((node, c, n) for c, n in children[node].items())

    def _step(self, node: int, char: str) -> tuple[int, int]:
        """The node after reading ``char`` and the tokens completed by it."""
        done = 0
        while (nxt := self.children[node].get(char)) is None:
            if node == 0:
                return 0, done + len(char.encode())
            done += self.popped[node]
            node = self.link[node]
        return nxt, done

    def count(self, word: str) -> int:
        node = total = 0
        for char in WORD_START + word:
            node, done = self._step(node, char)
            total += done
        while node:
            total += self.popped[node]
            node = self.link[node]
        return total


@lru_cache(maxsize=2)
def _word_counter(pieces: tuple[str, ...]):
    """A counter with a bounded memory of recent words, shared by the tasks of a process."""
    return lru_cache(maxsize=1 << 17)(PieceCounter(pieces).count)


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs(doc_id, text)``.

    Words are separated by white space, which costs no token. Null and blank texts count
    zero; repeated rows are counted each. Other columns are ignored. The vocabulary is sent
    to every executor and may hold ``MAX_VOCABULARY`` pieces.
    """
    if len(pieces) > MAX_VOCABULARY:
        raise ValueError(f"{len(pieces)} pieces are more than a vocabulary of {MAX_VOCABULARY}")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))
    word = re.compile(WORD)

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        count = _word_counter(shared.value)
        rows = []
        for text in texts:
            n = tokens = 0
            for match in word.finditer(text or ""):
                n += 1
                tokens += count(match.group())
            rows.append((n, tokens))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.select("doc_id", counts("text").alias("c")).select("doc_id", "c.*")
