"""Token-id files: whole documents in ascending id order, coded by ``rans``.

A file is a Parquet file whose rows are segments.  A segment holds whole
documents, the shared frequency table of its ids, the coded blocks with their
checkpoints and checksums, and each document's id and length.  Spark's own
writer commits the files, so a task that is run again leaves no half file.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalscope.llm import rans
from goalscope.llm.batches import numbered_pieces, text_slices
from goalscope.llm.tables import read_table, tokenizer_file
from goalscope.session import shared_output_dir

#: A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 2_000_000
#: Bytes of text whose pieces are looked up together; more share more repeated pieces.
TEXT_SLICE = 8 << 20
#: Ids of pieces that a worker remembers, in number of pieces; it starts afresh beyond this many.
REMEMBERED_PIECES = 1_200_000
#: Longer pieces, in characters, are encoded anew each time.
LONGEST_REMEMBERED = 64

#: Every split pattern without white space cuts between a Latin letter and these signs. Words alone recur more often than words with signs.
_BEFORE_SIGN = r"([a-zA-Z])([.,;:!?])"
#: Stands between new pieces that are encoded together; it never joins a neighbour across a space.
_MARK = "\x01"
_PIECES_AT_ONCE = 200

SEGMENT_SCHEMA = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("steps", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("symbols", pa.binary()), ("frequencies", pa.binary()), ("states", pa.binary()),
    ("offsets", pa.binary()), ("checksums", pa.binary()), ("words", pa.binary()),
])
SEGMENT_DDL = (
    "part int, segment int, n_ids long, steps int, doc_ids array<long>, lengths array<long>, "
    "symbols binary, frequencies binary, states binary, offsets binary, checksums binary, words binary"
)


def _segment_row(part: int, number: int, doc_ids: list, pieces: list[np.ndarray]) -> pa.RecordBatch:
    coded = rans.encode(np.concatenate(pieces))
    packed = [
        zlib.compress(coded.symbols.astype("<u4").tobytes()), zlib.compress(coded.frequencies.astype("<u4").tobytes()),
        coded.states.astype("<u8").tobytes(), coded.offsets.astype("<u4").tobytes(),
        coded.checksums.astype("<u4").tobytes(), coded.words.astype("<u4").tobytes(),
    ]
    values = [part, number, coded.n_ids, coded.steps, doc_ids, [len(x) for x in pieces], *packed]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, SEGMENT_SCHEMA.types)], schema=SEGMENT_SCHEMA)


class PieceEncoder:
    """Ids of whole texts, put together from remembered ids of the pieces between white space.

    This equals encoding each text at once for tokenizers that drop white space
    and never join text across it.  Others must be used with ``whole`` set.
    """

    def __init__(self, tokenizer, whole: bool = False):
        self.tokenizer, self.whole = tokenizer, whole
        self.mark = tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        """Piece ``i`` has the ids ``ids[ends[i]:ends[i + 1]]``."""
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        joined = [f" {_MARK} ".join(pieces[i:i + _PIECES_AT_ONCE]) + f" {_MARK}" for i in range(0, len(pieces), _PIECES_AT_ONCE)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._encode(joined)])
        marks = np.flatnonzero(ids == self.mark[0])
        if len(self.mark) == 1 and len(marks) == len(pieces):
            return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        # A piece holds the mark itself.
        each = self._encode(pieces)
        return np.concatenate(each), np.array([len(x) for x in each])

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it the ids of each of these different pieces start and end."""
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        texts = pieces.to_pylist()
        slots = np.fromiter(map(self.known.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(slots < 0)
        if not len(new):
            return self.ids, self.ends[slots], self.ends[slots + 1]
        # Pieces too long to remember come last, so that their ids can be cut off again.
        long = pc.utf8_length(pieces).to_numpy()[new] > LONGEST_REMEMBERED
        new, first, kept = new[np.argsort(long, kind="stable")], len(self.known), len(new) - int(long.sum())
        added = [texts[i] for i in new]
        found, lengths = self._encode_pieces(added)
        ids = np.concatenate([self.ids, found])
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        slots[new] = np.arange(first, first + len(new))
        self.known.update(zip(added[:kept], range(first, first + kept)))
        self.ids, self.ends = ids[:ends[first + kept]], ends[:first + kept + 1]
        return ids, ends[slots], ends[slots + 1]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; no text may be null."""
        if self.whole:
            each = self._encode(texts.to_pylist())
            return np.concatenate([np.zeros(0, np.uint32), *each]), np.array([len(x) for x in each], np.int64)
        bounds, numbers, pieces = numbered_pieces(pc.replace_substring_regex(texts, _BEFORE_SIGN, r"\1 \2"))
        ids, starts, ends = self._piece_ids(pieces)
        lengths = (ends - starts)[numbers]
        before = np.concatenate([[0], np.cumsum(lengths)])
        # Each id's place: its distance from the piece's first id in the output, counted from the piece's first remembered id.
        places = np.repeat(starts[numbers] - before[:-1], lengths)
        places += np.arange(before[-1])
        return ids[places], np.diff(before[bounds])


@lru_cache(maxsize=1)
def _piece_encoder(settings: str, whole: bool) -> PieceEncoder:
    """Built once in each Python worker and kept, with all that it remembers, for the worker's later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(settings)
    tokenizer.encode_special_tokens = True
    return PieceEncoder(tokenizer, whole)


def drops_spaces(tokenizer_json: str) -> bool:
    """Whether a tokenizer keeps only what its split pattern matches, which never holds white space."""
    settings = json.loads(tokenizer_json)
    steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
    kept = steps[0] if steps else {}
    pattern = kept.get("pattern", {}).get("Regex", "")
    return kept.get("behavior") == "Removed" and kept.get("invert") is True and pattern.endswith(r"[^\s\p{L}\p{N}]+") and " " not in pattern


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Tokenizes every whole text, ends each document with ``end_id`` and writes token files to ``path``.

    Documents go by ascending ``doc_id``, nulls first; rows with equal ids are
    all kept, next to each other.  A null or empty text gives the end id alone,
    an empty table gives files without segments, and other columns are ignored.
    Strings of special tokens in a text count as ordinary text.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        settings = file.read()
    shared, whole = docs.sparkSession.sparkContext.broadcast(settings), not drops_spaces(settings)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, size = _piece_encoder(shared.value, whole), TaskContext.get().partitionId(), 0, 0
        doc_ids, pieces = [], []
        for batch in text_slices(batches, TEXT_SLICE):
            ids, lengths = encoder(batch["text"])
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id)
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])):
                doc_ids.append(doc_id)
                pieces.append(text_ids)
                size += len(text_ids)
                if size >= SEGMENT_IDS:
                    yield _segment_row(part, number, doc_ids, pieces)
                    doc_ids, pieces, size, number = [], [], 0, number + 1
        if doc_ids:
            yield _segment_row(part, number, doc_ids, pieces)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    # The coded words are as dense as they get; compressing them again only costs time.
    ordered.mapInArrow(encode, SEGMENT_DDL).write.option("compression", "none").parquet(path)


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            take = lambda name, kind: np.frombuffer(batch[name][row].as_py(), kind)
            unpack = lambda name: np.frombuffer(zlib.decompress(batch[name][row].as_py()), "<u4")
            ids = rans.decode(rans.Segment(
                batch["n_ids"][row].as_py(), batch["steps"][row].as_py(), unpack("symbols"), unpack("frequencies").astype(np.uint64),
                take("states", "<u8").reshape(-1, rans.LANES), take("offsets", "<u4"), take("checksums", "<u4"), take("words", "<u4"),
            ))
            doc_ids, lengths = batch["doc_ids"][row].values, np.array(batch["lengths"][row].as_py(), np.int64)
            ends = np.cumsum(lengths)
            starts = ends - lengths
            texts = pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
            same = lambda name: pa.array(np.full(len(ends), batch[name][row].as_py(), np.int32))
            yield pa.RecordBatch.from_arrays(
                [same("part"), same("segment"), doc_ids, pa.array(starts), pa.array(lengths), texts],
                ["part", "segment", "doc_id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before this one.  ``ids`` is
    binary, each id a little-endian unsigned 32-bit integer.  A damaged block
    fails the job.
    """
    segments = spark.read.schema(SEGMENT_DDL).parquet(path)
    sizes = segments.select("part", "segment", "n_ids")
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each part, and within a part one for each segment.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("segment_start")).join(parts, "part")
    docs = segments.mapInArrow(_decode_segments, "part int, segment int, doc_id long, start long, n_tokens long, ids binary")
    start = (F.col("part_start") + F.col("segment_start") + F.col("start")).alias("start")
    return docs.join(starts, ["part", "segment"]).select("doc_id", start, "n_tokens", "ids")


def token_file_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Writes all documents as token files and lists, as read back, where each document lies and a checksum of its ids."""
    path = path or shared_output_dir(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
