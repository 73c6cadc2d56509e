"""Helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of ``text``, so memory depends on neither row count nor batch size.

    A longer text gets a slice of its own.  Null texts come out empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch["text"], "")
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def returns_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Makes a function on batches give the memory it has freed back to the system when it ends.

    Python workers live on between tasks, so what they keep is missing to the
    executor, also while it runs later stages without Python.
    """
    @wraps(work)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library has this.
        getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)(0)

    return wrapped


def numbered_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cuts texts at ASCII white space.

    Returns where each text's pieces start (and the last end), each piece's
    number, and the different pieces by number.  Neighbouring white space
    leaves empty pieces.
    """
    lists = pc.split_pattern(pc.replace_substring_regex(texts, r"[\t-\r]", " "), " ")
    pieces = lists.flatten().dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    return starts, pieces.indices.to_numpy(), pieces.dictionary
