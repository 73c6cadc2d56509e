"""Round trips and brute-force comparisons of the coders that need no Spark."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from goalscope.llm import byte_bpe, licenses, rans, token_files
from goalscope.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return byte_bpe.Vocabulary.from_text(file.read())


@pytest.mark.parametrize("n", [0, 1, 31, 33, 70_000, 200_001])
def test_coded_ids_come_back(n):
    ids = (np.random.default_rng(n).pareto(1.2, n) * 3).astype(np.uint32) % 50_000
    coded = rans.encode(ids)
    assert (rans.decode(coded) == ids).all()
    if n > 70_000:
        assert coded.words.nbytes < ids.nbytes / 2
        coded.words[5] ^= 1
        with pytest.raises(rans.DamagedSegment):
            rans.decode(coded)


def test_pieces_encode_as_tiktoken_does(vocabulary):
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    chance = random.Random(3)
    # Made-up texts of letters, spaces and signs that split in unusual ways.
    texts = ["", "a" * 2000] + ["".join(chance.choice("abeé ñ\n\t\x1c\x85'sT1漢🎉.") for _ in range(40)) for _ in range(500)]
    for text in texts:
        ids = np.frombuffer(byte_bpe._text_ids(text, byte_bpe.regex.compile(byte_bpe.SPLIT_PATTERN).findall, vocabulary, {}), "<u4").tolist()
        assert ids == known.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_remembered_pieces_give_the_ids_of_the_whole_text():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        settings = file.read()
    tokenizer = Tokenizer.from_str(settings)
    tokenizer.encode_special_tokens = True
    encode, chance = token_files.PieceEncoder(tokenizer), random.Random(4)
    assert token_files.drops_spaces(settings)
    # Made-up texts with combining marks, odd white space, final sigmas and strings of special tokens.
    signs = ["a", "É", "e\u0301", "\u0301", "\u0327", "ΑΣ", "Σ", "İ", "'s", "'", "1", "漢", "🎉", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\u200b", "<|endoftext|>", ".", " ", " ", " ", "  "]
    signs += ["\x01", "a\x01b", "x" * 70, "word.", "a,b", "\x0b"]
    for size in [0, 1, 40, 3000, 40]:
        texts = ["".join(chance.choices(signs, k=chance.randrange(30))) for _ in range(size)]
        ids, lengths = encode(pa.array(texts, pa.string()))
        found = [x.tolist() for x in np.split(ids, np.cumsum(lengths))[:-1]]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert max(map(len, encode.known), default=0) <= token_files.LONGEST_REMEMBERED


def test_ids_of_any_size_are_coded():
    for ids in ([0], [2**32 - 1, 5, 5], [7] * 100):
        assert rans.decode(rans.encode(np.array(ids, np.uint32))).tolist() == ids


def test_appends_and_edits_equal_a_fresh_encoding(vocabulary):
    chance = random.Random(5)
    data = bytes(chance.choice(b"the and of ") for _ in range(400))
    prefixes = byte_bpe.PrefixTokens(vocabulary, data[:200])
    prefixes.append(data[200:])
    for _ in range(50):
        start = chance.randrange(len(prefixes.data))
        computed = prefixes.replace(start, min(len(prefixes.data), start + chance.randrange(4)), bytes(chance.choice(b"then ") for _ in range(chance.randrange(4))))
        assert prefixes.last == byte_bpe.PrefixTokens(vocabulary, prefixes.data).last
        assert computed <= len(prefixes.data)


def test_alignment_covers_a_template_with_changed_words():
    template = licenses.words(licenses.TEMPLATES["MIT"][1])
    text = ["intro"] * 30 + [w for i, w in enumerate(template) if i % 12] + ["outro"] * 30
    (coverage, _, name, first, _), *_ = licenses.scan_text(text, [("MIT", template)])
    assert name == "MIT" and 0.9 < coverage < 1 and first == 30
    assert licenses.scan_text(["license", "mit"] * 5, [("MIT", template)]) == []
    assert os.path.basename(tokenizer_file("x", "/folder")) == "x"
