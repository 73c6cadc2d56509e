"""Aligns the tokens of two tokenizers on the same texts.

Tokens are byte intervals.  All tokens of both sides are sorted by start, and
a running maximum of their ends shows where both sides pause together: there a
group ends.  Inside a group, each token is paired with those it overlaps.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.llm.batches import text_slices
from goalscope.llm.byte_bpe import SPLIT_PATTERN
from goalscope.llm.tables import read_table, tokenizer_file
from goalscope.session import shared_output_dir

#: Bytes of text aligned at once; each needs about 100 bytes of memory.
ALIGNED_BYTES = 1 << 20


class TokenPair:
    """Two tokenizers, the bytes of their tokens and the printed form of their ids."""

    def __init__(self, ranks: bytes, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            self.a_bytes[rank] = token
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        # Printed ids by code: twice the id, plus one for the last token of a side in its group.
        self.printed = [f"{i}{end}" for size, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for i in range(size) for end in ends]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides, or none where they don't spell a space and the text."""
        if not text:
            return [], []
        a, b, spelt = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1), (" " + text).encode()
        if b"".join([self.a_bytes[i] for i in a]) != spelt or b"".join([self.b_bytes[i] for i in b]) != spelt:
            return [], []
        return a, b


@lru_cache(maxsize=1)
def _token_pair(ranks: bytes, model: bytes) -> TokenPair:
    """Built once in each Python worker and kept for its later tasks."""
    return TokenPair(ranks, model)


def coalesced_groups(starts: np.ndarray, ends: np.ndarray, is_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all tokens by start, and each ordered token's group.

    A group ends where the next start reaches the greatest end so far.
    """
    order = np.lexsort((is_b, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = starts[order][1:] >= reached[:-1]
    return order, np.concatenate([[0], np.cumsum(breaks)]) if len(order) else np.zeros(0, np.int64)


def overlapping_pairs(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that share a byte, as places in the two lists, which are in text order.

    There are fewer pairs than tokens, since each pair starts where one of its tokens does.
    """
    first = np.searchsorted(b_ends, a_starts, "right")
    count = np.searchsorted(b_starts, a_ends, "left") - first
    a = np.repeat(np.arange(len(a_starts)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


def _aligned(texts: list[str], pair: TokenPair) -> tuple[list, ...]:
    """Per text: tokens of A and B, groups, overlaps, the digest of its groups, and its links' id pairs as bytes."""
    encoded = [pair.encode(text) for text in texts]
    a_counts, b_counts = (np.array([len(x[side]) for x in encoded], np.int64) for side in (0, 1))
    a_ids, b_ids = (np.array([i for x in encoded for i in x[side]], np.int64) for side in (0, 1))
    # Both sides of a text have the same bytes, so running sums over all texts keep the texts apart.
    a_ends, b_ends = np.cumsum(pair.a_sizes[a_ids]), np.cumsum(pair.b_sizes[b_ids])
    a_starts, b_starts = a_ends - pair.a_sizes[a_ids], b_ends - pair.b_sizes[b_ids]
    is_b = np.repeat([False, True], [len(a_ids), len(b_ids)])
    order, groups = coalesced_groups(np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends]), is_b)
    by_token = np.empty_like(groups)
    by_token[order] = groups

    # Tokens as printed: by group, A before B.
    printed = np.lexsort((is_b, by_token))
    side, group = is_b[printed], by_token[printed]
    last = np.ones(len(printed), np.int64)
    last[:-1] = (side[1:] != side[:-1]) | (group[1:] != group[:-1])
    codes = 2 * np.concatenate([a_ids, b_ids + len(pair.a_bytes)])[printed] + last
    token_ends = np.cumsum(a_counts + b_counts)
    pieces = [pair.printed[code] for code in codes.tolist()]
    digests = [
        hashlib.sha256("".join(pieces[end - n:end])[:-1].encode()).hexdigest() if n else ""
        for end, n in zip(token_ends.tolist(), (a_counts + b_counts).tolist())
    ]

    a, b = overlapping_pairs(a_starts, a_ends, b_starts, b_ends)
    linked = a_ends[a] == b_ends[b]
    pairs = (a_ids[a[linked]] * len(pair.b_bytes) + b_ids[b[linked]]).astype("<u8" if len(pair.a_bytes) * len(pair.b_bytes) >> 32 else "<u4")
    text_of_a = np.repeat(np.arange(len(texts)), a_counts)
    overlaps = np.bincount(text_of_a[a], minlength=len(texts))
    links = np.bincount(text_of_a[a[linked]], minlength=len(texts))
    ends = np.cumsum(links)
    last_group = np.concatenate([[-1], group])[token_ends]
    n_groups = np.diff(np.maximum.accumulate(last_group), prepend=-1)
    return a_counts, b_counts, n_groups, overlaps, digests, [pairs[end - n:end].tobytes() for end, n in zip(ends, links)]


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, groups_sha256 string, links binary"
_SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_overlaps long"


def align_tokens(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Aligns a byte-level BPE (A) with a sentencepiece model (B) on every whole text.

    A reads a space and the text, B the text, as it puts the space there
    itself.  Strings of special tokens are ordinary text.  Returns ``doc_id``,
    the numbers of tokens, groups and overlapping pairs, a digest of the groups
    (``a1,a2|b1;a3|b2`` with decimal ids) and ``links``: for each pair of
    tokens that end together, A's id times B's vocabulary size plus B's id, as
    little-endian unsigned integers (64-bit if the vocabularies need it, else 32-bit).

    Null and empty texts, and those that a side can't spell back, have no
    tokens: zeros, no digest and no links.  A repeated row is aligned again,
    an empty table gives an empty one, and other columns are ignored.
    """
    with open(rank_file, "rb") as ranks, open(model_file, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((ranks.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(*shared.value)
        for part in text_slices(batches, ALIGNED_BYTES):
            a, b, groups, overlaps, digests, links = _aligned(part["text"].to_pylist(), pair)
            numbers = [pa.array(x, pa.int64()) for x in (a, b, groups, overlaps)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *numbers, pa.array(digests, pa.string()), pa.array(links, pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "groups_sha256", "links"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(align, _ALIGNED)


def link_counts(aligned: DataFrame, kind: str) -> DataFrame:
    """How many links join each pair of ids: ``pair``, ``n``.

    Of two tokens that end together one ends with the other, so there are at
    most as many different pairs as the two vocabularies have bytes, however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                new, n = np.unique(np.frombuffer(b"".join(part["links"].to_pylist()), kind), return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, new.astype(np.int64)]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Adds to each aligned document how common its links are in the whole corpus.

    ``n_links``, ``count_sum`` (over its links, how many links of the corpus
    join the same ids) and ``n_best`` (links whose count is the highest for
    their B id, ties included).
    """
    with open(rank_file, "rb") as ranks, open(model_file, "rb") as model:
        pair = TokenPair(ranks.read(), model.read())
    n_b = len(pair.b_bytes)
    kind = "<u8" if len(pair.a_bytes) * n_b >> 32 else "<u4"
    table = link_counts(aligned, kind).orderBy("pair").toArrow()
    pairs, counts = table["pair"].to_numpy(), table["n"].to_numpy()
    highest = np.zeros(n_b, np.int64)
    np.maximum.at(highest, pairs % n_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[pairs % n_b]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            sums = []
            for links in batch["links"]:
                place = np.searchsorted(known, np.frombuffer(links.as_py(), kind))
                sums.append((len(place), int(best[place].sum()), int(counts[place].sum())))
            n_links, n_best, count_sum = (pa.array([x[i] for x in sums], pa.int64()) for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_a"], batch["n_b"], batch["n_groups"], n_links, n_best, count_sum, batch["groups_sha256"], batch["n_overlaps"]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"],
            )

    return aligned.mapInArrow(score, _SCORED)


def aligned_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Aligns two tokenizers on all documents and scores each document's links.

    The alignment is written to ``path``, so that no text is encoded twice.
    """
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    path = path or shared_output_dir(spark, "token-alignment")
    align_tokens(read_table(spark, data_dir, "documents"), *files).write.option("compression", "zstd").parquet(path)
    return score_links(spark.read.parquet(path), *files)
