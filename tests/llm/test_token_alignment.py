"""Aligned tokens against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from goalscope.llm import token_alignment
from goalscope.llm.tables import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(13)
    # Made-up texts; the sign U+2581 can't be spelt back, as the second tokenizer reads it as a space.
    parts = ["the", " goal", "Ziele", "é", "漢字", "🎉", "\n", "\t", "  ", "<|endoftext|>", "<s>", "1999", "...", "\x01", "'s"]
    drawn = ["".join(chance.choices(parts, k=chance.randrange(1, 30))) for _ in range(200)]
    return [None, "", " ", "a", "▁", "a ▁b", "word " * 2000, *drawn, *drawn[:3]]


def _tokens(texts):
    """Per text the ids of both sides by the byte they end at, spelt by the libraries' own tables."""
    a_side, b_side = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    printable = [ch for ch in ByteLevel.alphabet()]
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    assert set(byte_of) == set(printable)
    for text in texts:
        ends, spelt = [], []
        ids = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        for own, is_a in zip(ids, (True, False)):
            place, found, joined = 0, {}, b""
            for i in own:
                piece = a_side.id_to_token(i) if is_a else b_side.id_to_piece(i)
                data = bytes(byte_of[c] for c in piece) if is_a else bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()
                place, joined = place + len(data), joined + data
                found[place] = i
            ends.append(found)
            spelt.append(joined)
        yield ends if text and spelt == [(" " + text).encode()] * 2 else [{}, {}]


def test_groups_and_link_counts_equal_a_plain_walk(spark, texts, tmp_path):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    token_alignment.align_tokens(docs, *FILES).write.parquet(str(tmp_path / "aligned"))
    scored = token_alignment.score_links(spark.read.parquet(str(tmp_path / "aligned")), *FILES)
    found = {r["doc_id"]: r for r in scored.collect()}

    both = list(_tokens(texts))
    assert both[4] == both[5] == [{}, {}] and both[3] != [{}, {}]
    links = [[(a[end], b[end]) for end in sorted(a.keys() & b.keys())] for a, b in both]
    counts = Counter(link for own in links for link in own)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, ((a, b), own) in enumerate(zip(both, links)):
        groups, before = [], 0
        for end in sorted(a.keys() & b.keys()):
            groups.append("|".join(",".join(str(side[e]) for e in sorted(side) if before < e <= end) for side in (a, b)))
            before = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected = (i, len(a), len(b), len(groups), len(own), sum(counts[x] == highest[x[1]] for x in own), sum(counts[x] for x in own), digest)
        assert tuple(found[i])[:8] == expected


def test_an_empty_table_and_a_null_id(spark):
    docs = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert [r["n_a"] for r in token_alignment.score_links(token_alignment.align_tokens(docs, *FILES), *FILES).collect()] == [2]
    none = token_alignment.align_tokens(docs.limit(0), *FILES)
    assert token_alignment.score_links(none, *FILES).count() == 0


def test_overlapping_pairs_and_groups_of_random_intervals():
    chance = np.random.default_rng(5)
    for _ in range(200):
        size = int(chance.integers(1, 30))
        ends = [np.unique(np.append(chance.integers(1, size + 1, chance.integers(0, 12)), size)) for _ in range(2)]
        starts = [np.concatenate([[0], own[:-1]]) for own in ends]
        pairs = token_alignment.overlapping_pairs(starts[0], ends[0], starts[1], ends[1])
        expected = [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1])) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
        assert list(zip(*(x.tolist() for x in pairs))) == expected
        is_b = np.repeat([False, True], [len(x) for x in ends])
        order, groups = token_alignment.coalesced_groups(np.concatenate(starts), np.concatenate(ends), is_b)
        shared = np.intersect1d(*ends)
        assert groups.tolist() == np.searchsorted(shared, np.concatenate(starts)[order], "right").tolist()
