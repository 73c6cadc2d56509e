"""Token counts equal the libraries' own, wherever a piece's length comes from."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from goalscope.llm import token_counts
from goalscope.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, n_tokens string, piece string"


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)
    # Made-up texts of frequent words, signs that split oddly and strings of special tokens.
    parts = ["the", "The", "a.b", "it's", "x!'s", "É", "é", "́", "ΑΣ.Α", "漢字", "🎉🎉", "\n", "\t\x0b", " ", "\x01", "a\x01b", "<|endoftext|>", "x<|startoftext|>.", "...", " ", "  ", "1234"]
    drawn = ["".join(chance.choice(parts) + chance.choice([" ", " ", ""]) for _ in range(chance.randrange(40))) for _ in range(400)]
    return [None, "", " ", "the " * 3000, "x" * 5000, *drawn, *drawn[:5]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, texts, name):
    path = tokenizer_file(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        length = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    else:
        length = lambda text, model=SentencePieceProcessor(model_file=path): len(model.encode(text))
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_counts.count_tokens(docs, path, limit=100).collect()}
    expected = {i: (len((t or "").encode()), length(t or "")) for i, t in enumerate(texts)}
    assert found == {i: (*both, both[1] > 100) for i, both in expected.items()}
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_null_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a"), (7, "a")], "doc_id long, text string")
    found = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found) == [(0, 2), (7, 1), (7, 1)]


def test_frequent_pieces_survive_a_crowd_of_rare_ones(monkeypatch):
    monkeypatch.setattr(token_counts, "COUNTED_PIECES", 50)
    tables = [pa.table({"piece": ["often", *[f"rare{i}-{j}" for j in range(40)]], "n": [20] + [1] * 40}) for i in range(30)]
    kept, total = token_counts._frequent(iter(tables))
    counts = dict(zip(kept["piece"].to_pylist(), kept["n"].to_pylist()))
    assert total == 30 * 60 and len(counts) <= 50
    assert 600 - total / 50 <= counts["often"] <= 600


def test_table_holds_exactly_the_frequent_pieces(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT_SHARE", 0.1)
    docs = spark.createDataFrame([("a a a b",), ("a b c. d",), (None,), ("e f",)], "text string")
    assert {r["piece"] for r in token_counts.frequent_pieces(docs).collect()} == {"a", "b"}
