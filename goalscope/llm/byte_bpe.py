"""Byte-level BPE by prefix dynamic programming.

Greedy pair merging gives every byte string one encoding, and every prefix of
that string is itself encoded by a chain of last tokens: the last token of a
prefix is the only token that ends there and may follow the last token of the
shorter prefix before it.  ``PrefixTokens`` stores that one token per prefix.
Appending bytes only adds entries, and an edit keeps the entries before it and
stops as soon as the new entries agree with the old ones again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.llm.batches import returns_memory, text_slices
from goalscope.llm.tables import read_table, tokenizer_file

#: How text is cut into pieces before the merges, for the .tiktoken rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encodings of pieces that a worker remembers; it starts afresh beyond this many.
REMEMBERED_PIECES = 400_000

#: Pairs of tokens that a worker remembers.
REMEMBERED_PAIRS = 300_000

_NEVER = 1 << 62


class Vocabulary:
    """Tokens by rank, how each was merged, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self.reachable: dict[bytes, int] = {}
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            if len(token) == 1:
                self.reachable[token] = rank
                continue
            for cut in range(1, len(token)):
                left, right = self.reachable.get(token[:cut]), self.reachable.get(token[cut:])
                if left is not None and right is not None and self._stay_apart(left, right):
                    self._merged[left, right] = rank
                    self._halves[rank] = (left, right)
                    self.reachable[token] = rank
                    break
        self.longest = max(map(len, self.reachable), default=1)

    @classmethod
    def from_text(cls, lines: bytes) -> Vocabulary:
        """From the lines of a rank file: a token in base64, a space, its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())})

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Goes back in time: the younger of the two neighbours is replaced by
        the half that touched the border before it was merged.  A merge across
        the border counts if it comes before that neighbour grew; of equal
        merges the one further left comes first.
        """
        grows_at = _NEVER
        while True:
            if self._merged.get((left, right), _NEVER) < grows_at:
                return False
            left_halves, right_halves = self._halves.get(left), self._halves.get(right)
            if left_halves and (left > right or not right_halves):
                grows_at, left = left, left_halves[1]
            elif right_halves:
                grows_at, right = right + 1, right_halves[0]
            else:
                return True

    def may_follow(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            known = self._apart[pair] = self._stay_apart(left, right)
        return known

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The last token of ``data[:end]``, given those of all shorter prefixes."""
        reachable = self.reachable
        for start in range(max(0, end - self.longest), end):
            token = reachable.get(data[start:end])
            if token is not None and (start == 0 or self.may_follow(last[start - 1], token)):
                return token
        raise ValueError(f"no token for byte {data[end - 1]}")

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of text; a piece that is itself a token stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else PrefixTokens(self, piece).ids()

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTokens:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries for the old bytes stay as they are."""
        self.data += more
        for end in range(len(self.last) + 1, len(self.data) + 1):
            self.last.append(self.vocabulary.last_token(self.data, end, self.last))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:stop]``; returns how many entries were computed.

        An entry depends on at most ``longest`` entries before it and the
        bytes between, so once that many entries in a row behind the edit
        equal the old ones, all later ones do too.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            token = self.vocabulary.last_token(self.data, end, self.last)
            self.last.append(token)
            same = same + 1 if end > start + len(new) and old[end - 1 - shift] == token else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift:]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


@lru_cache(maxsize=2)
def _worker_state(lines: bytes) -> tuple[Vocabulary, dict[str, bytes]]:
    """Built once in each Python worker and kept for its later tasks."""
    return Vocabulary.from_text(lines), {}


def _text_ids(text: str, cut, vocabulary: Vocabulary, known: dict[str, bytes]) -> bytes:
    parts = []
    for piece in cut(text):
        ids = known.get(piece)
        if ids is None:
            if len(known) >= REMEMBERED_PIECES:
                known.clear()
            ids = np.array(vocabulary.encode_piece(piece.encode()), "<u4").tobytes()
            if len(piece) < 64:
                known[piece] = ids
        parts.append(ids)
    return b"".join(parts)


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens``, ``ids``.

    ``ids`` is binary, each id a little-endian unsigned 32-bit integer.  A null
    or empty text has no tokens; a repeated row is encoded again; other columns
    of ``docs`` are ignored.  The rank file is read on the driver and sent to
    the workers, under a megabyte for 50,000 tokens.
    """
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @returns_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _worker_state(shared.value)
        cut = regex.compile(pattern).findall
        for batch in text_slices(batches):
            ids = [_text_ids(text.as_py(), cut, vocabulary, known) for text in batch["text"]]
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lengths, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for, to ``doc_id``, ``n_tokens`` and ``ids``.

    Null ids decode to no bytes.  An id outside the vocabulary fails the job.
    """
    with open(rank_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = _worker_state(shared.value)
        for batch in batches:
            texts = [vocabulary.decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document the number of tokens, and SHA-256 digests of its ids and of the bytes they decode to."""
    return decode_documents(encode_documents(docs, rank_file), rank_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes all documents with the multilingual byte-level vocabulary."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
