"""Token counts without storing or shuffling tokens.

Lengths are looked up in two tiers.  A compact table of the corpus's frequent
pieces goes to every worker; pieces that it lacks are encoded and remembered
there.  Texts stay where they were read: only each task's few frequent pieces
are ever exchanged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.llm.batches import numbered_pieces, text_slices
from goalscope.llm.tables import read_table, tokenizer_file
from goalscope.llm.token_files import drops_spaces
from goalscope.session import materialize

#: A piece enters the shared table if it makes up this share of all pieces, so the table has at most 50,000 rows.
FREQUENT_SHARE = 1 / 50_000
#: Pieces that a task counts at once; a quarter of ``FREQUENT_SHARE`` is the most that a count can miss.
COUNTED_PIECES = 200_000
#: Longer pieces are never shared, which bounds the table's size in bytes.
LONGEST_SHARED = 64
#: Lengths that a worker remembers; it starts afresh beyond this many.
REMEMBERED_LENGTHS = 300_000

#: Stands between pieces that are encoded together; it never joins a neighbour across a space.
_MARK = "\x01"
_PIECES_AT_ONCE = 200


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Pieces between white space, and signs behind a Latin letter apart from it, so that most pieces recur."""
    return numbered_pieces(pc.replace_substring_regex(texts, r"([a-zA-Z])([.,;:!?])", r"\1 \2"))


class PieceLengths:
    """Numbers of tokens of pieces, for tokenizers that drop white space."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.mark = tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
        self.known: dict[str, int] = {}

    def _encode(self, pieces: list[str]) -> list[int]:
        plain = [piece for piece in pieces if _MARK not in piece]
        joined = [f" {_MARK} ".join(plain[i:i + _PIECES_AT_ONCE]) + f" {_MARK}" for i in range(0, len(plain), _PIECES_AT_ONCE)]
        lengths = []
        for found in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            marks = np.flatnonzero(np.array(found.ids) == self.mark)
            lengths += (np.diff(marks, prepend=-1) - 1).tolist()
        if len(plain) == len(pieces):
            return lengths
        of = dict(zip(plain, lengths))
        return [of[piece] if piece in of else len(self.tokenizer.encode(piece, add_special_tokens=False).ids) for piece in pieces]

    def __call__(self, pieces: list[str]) -> list[int]:
        """Lengths of different pieces."""
        if len(self.known) > REMEMBERED_LENGTHS:
            self.known.clear()
        new = [piece for piece in pieces if piece not in self.known]
        found = dict(zip(new, self._encode(new)))
        lengths = [found[piece] if piece in found else self.known[piece] for piece in pieces]
        self.known.update(found)
        return lengths


@lru_cache(maxsize=1)
def _piece_lengths(settings: str) -> PieceLengths:
    """Built once in each Python worker and kept for its later tasks."""
    return PieceLengths(_json_tokenizer(settings))


def _json_tokenizer(settings: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(settings)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _frequent(tables: Iterator[pa.Table]) -> tuple[pa.Table, int]:
    """Frequent pieces of a task with counts that are at most ``total / COUNTED_PIECES`` too low, and the total."""
    kept, total = pa.table({"piece": pa.array([], pa.string()), "n": pa.array([], pa.int64())}), 0
    for table in tables:
        total += pc.sum(table["n"]).as_py() or 0
        kept = pa.concat_tables([kept, table]).group_by("piece").aggregate([("n", "sum")]).rename_columns(["piece", "n"])
        if kept.num_rows > COUNTED_PIECES:
            counts = kept["n"].to_numpy()
            spare = int(np.partition(counts, -COUNTED_PIECES - 1)[-COUNTED_PIECES - 1])
            kept = kept.set_column(1, "n", pa.array(counts - spare)).filter(pa.array(counts > spare))
    return kept, total


def frequent_pieces(docs: DataFrame) -> DataFrame:
    """Pieces that make up at least ``FREQUENT_SHARE`` of all pieces: ``piece``, ``n``.

    Each task sends its own frequent pieces alone.  Counts can be a little too
    low, so a piece near the limit may be missing; a piece below it never gets in.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.Table]:
            for part in text_slices(batches):
                _, numbers, pieces = _pieces(part["text"])
                n = np.bincount(numbers, minlength=len(pieces)).astype(np.int64)
                sized = pc.binary_length(pieces).to_numpy(zero_copy_only=False)
                yield pa.table({"piece": pieces, "n": pa.array(n)}).filter(pa.array((sized > 0) & (sized <= LONGEST_SHARED)))

        kept, total = _frequent(counted())
        kept = kept.filter(pc.greater_equal(kept["n"], 0.75 * FREQUENT_SHARE * total))
        yield from kept.to_batches()
        yield pa.RecordBatch.from_pydict({"piece": pa.array([None], pa.string()), "n": pa.array([total], pa.int64())})

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "piece string, n long")
    counts = materialize(counts.groupBy("piece").agg(F.sum("n").alias("n")))
    total = counts.where("piece IS NULL").agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("piece").isNotNull() & (F.col("n") >= FREQUENT_SHARE * total))


def _two_tier_lengths(docs: DataFrame, settings: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _piece_lengths(shared.value)(batch["piece"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["piece"], pa.array(lengths, pa.int32())], ["piece", "length"])

    table = frequent_pieces(docs).select("piece").mapInArrow(measure, "piece string, length int").toArrow()
    tier = docs.sparkSession.sparkContext.broadcast((table["piece"].combine_chunks(), table["length"].to_numpy()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths_of = _piece_lengths(shared.value)
        frequent_words, frequent_lengths = tier.value
        for part in text_slices(batches):
            starts, numbers, pieces = _pieces(part["text"])
            place = pc.fill_null(pc.index_in(pieces, value_set=frequent_words), -1).to_numpy()
            lengths = np.zeros(len(pieces), np.int64)
            lengths[place >= 0] = frequent_lengths[place[place >= 0]]
            missed = np.flatnonzero(place < 0)
            lengths[missed] = lengths_of(pieces.take(pa.array(missed)).to_pylist())
            before = np.concatenate([[0], np.cumsum(lengths[numbers])])
            yield _counted(part, before[starts[1:]] - before[starts[:-1]])

    return docs.mapInArrow(count, _COUNTS)


_COUNTS = "doc_id long, n_bytes long, n_tokens long"


def _counted(part: pa.RecordBatch, n_tokens) -> pa.RecordBatch:
    sizes = pc.binary_length(part["text"]).cast(pa.int64())
    return pa.RecordBatch.from_arrays([part["doc_id"], sizes, pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def _whole_text_lengths(docs: DataFrame, settings: str | bytes) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if isinstance(shared.value, bytes):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=shared.value)
            encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            tokenizer = _json_tokenizer(shared.value)
            encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for part in text_slices(batches):
            yield _counted(part, [len(ids) for ids in encode(part["text"].to_pylist())])

    return docs.mapInArrow(count, _COUNTS)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every whole text.

    Takes a tokenizers file (.json) or a sentencepiece model (.model).  No
    tokens are added; strings of special tokens in a text count as the library
    counts them by default.  A null or empty text has no bytes and no tokens,
    a repeated row is counted again, an empty table gives an empty one, and
    other columns of ``docs`` are ignored.  Tokenizers that keep white space
    can't be looked up piece by piece, so their texts are encoded whole.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with open(tokenizer_path, "rb") as file:
        settings = file.read()
    if tokenizer_path.endswith(".json"):
        settings = settings.decode()
        counts = _two_tier_lengths(rows, settings) if drops_spaces(settings) else _whole_text_lengths(rows, settings)
    else:
        counts = _whole_text_lengths(rows, settings)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the tokens of all documents and marks those too long for a context of 2048."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
