import os

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from regnet.llm import queries
from regnet.llm import token_counts as tc


def greedy(word, pieces):
    """Longest match by trying every length."""
    text, n = tc.WORD_START + word, 0
    while text:
        size = next((k for k in range(len(text), 0, -1) if text[:k] in pieces), 0)
        n += 1 if size else len(text[0].encode())
        text = text[size or 1:]
    return n


@pytest.mark.parametrize("pieces", [
    {"▁", "a", "b", "abab", "aba", "ba", "▁ab"},
    {"▁a", "abcdx", "bcdy", "cdz", "d", "a", "b", "c"},
    {"aaaa", "aa", "▁aaa", "xyz"},
    {"▁un", "aff", "able", "affable", "a", "b"},
])
def test_count_equals_longest_match(pieces):
    counter = tc.PieceCounter(pieces)
    words = ["", "a", "abababa", "abcdx", "abcdyz", "abcdz", "aaaaaaa", "xyxyz", "unaffable", "é😀", "▁", "unaffabl"]
    assert [counter.count(w) for w in words] == [greedy(w, pieces) for w in words]


def test_documents_match_a_word_piece_tokenizer(spark, sf001):
    pieces = tc.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = ["[UNK]"] + [p[1:] if p.startswith("▁") else f"##{p}" for p in pieces if p != "▁"]
    model = models.WordPiece({p: i for i, p in enumerate(dict.fromkeys(vocabulary))}, unk_token="[UNK]",
                             max_input_chars_per_word=1000)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = {r.doc_id: r.text for r in queries.table(spark, sf001, "documents").collect()}
    compared = 0
    for row in queries.document_token_counts(spark, sf001).collect():
        encoded = tokenizer.encode(texts[row.doc_id])
        assert row.n_words == len(texts[row.doc_id].split())
        if "[UNK]" not in encoded.tokens:
            compared += 1
            assert row.n_tokens == len(encoded.tokens)
    assert compared > 500


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "ab ab"), (4, "ab ab"), (None, "b"), (5, "ab" * 100_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as c", "2 as n_tokens")
    found = tc.count_tokens(table, ["▁ab", "ab", "▁", "b"]).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 2, 2), (4, 2, 2), (None, 1, 2), (5, 1, 100_000)]))
    assert tc.count_tokens(table.limit(0), ["a"]).count() == 0
