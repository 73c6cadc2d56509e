"""Static range asymmetric numeral system (rANS) coding of token ids.

A segment of ids shares one frequency table.  It is cut into blocks that are
coded independently, each by ``LANES`` interleaved coder states that write to
one stream of words.  A checkpoint every few hundred steps keeps the states and
the place in the stream, so a reader can start at any checkpoint; ``decode``
starts at all of them at once.  Each block has a checksum of its ids.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies in a table add up to 2 ** PRECISION.
PRECISION = 20
#: Coder states stay at or above 2 ** 31 and move 32 bits at a time.
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 32
BLOCK_IDS = 65_536
CHECKPOINT_STEPS = 256


class DamagedSegment(ValueError):
    """The decoded ids of a block do not match its checksum."""


@dataclass
class Segment:
    """One coded run of ids; ``states`` and ``offsets`` have a row for each checkpoint of each block."""

    n_ids: int
    steps: int
    symbols: np.ndarray
    frequencies: np.ndarray
    states: np.ndarray
    offsets: np.ndarray
    checksums: np.ndarray
    words: np.ndarray


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2 ** PRECISION, each at least 1."""
    total = 1 << PRECISION
    if len(counts) > total // 2:
        raise ValueError(f"more than {total // 2} different ids in one segment")
    scaled = np.maximum(1, counts.astype(np.int64) * total // counts.sum())
    while (excess := int(scaled.sum()) - total) > 0:
        most = int(scaled.argmax())
        scaled[most] -= min(excess, int(scaled[most]) // 2)
    scaled[int(scaled.argmax())] -= excess
    return scaled.astype(np.uint64)


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in order, each id's rank among them, and how often each occurs."""
    if int(ids.max()) > 8 * len(ids) + (1 << 20):
        return np.unique(ids, return_inverse=True, return_counts=True)
    # Small ids are counted without sorting them.
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    ranks = np.zeros(len(counts), np.int32)
    ranks[symbols] = np.arange(len(symbols))
    return symbols, ranks[ids], counts[symbols]


def _starts(freq: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(freq)[:-1].astype(np.uint64)])


def encode(ids: np.ndarray) -> Segment:
    """Codes a run of unsigned 32-bit ids; an empty run gives a segment without blocks."""
    n = len(ids)
    if not n:
        none = np.zeros(0, np.uint32)
        return Segment(0, 0, none, none.astype(np.uint64), np.zeros((0, LANES), np.uint64), none, none, none)
    symbols, ranks, counts = _ranked(ids)
    freq = frequencies(counts)
    start = _starts(freq)
    blocks = -(-n // BLOCK_IDS)
    steps = -(-n // (blocks * LANES))
    parts = -(-steps // CHECKPOINT_STEPS)
    every = -(-steps // parts)
    steps = every * parts
    # The last block is filled up with the most frequent id, which costs the fewest bits.
    padded = np.full(blocks * steps * LANES, counts.argmax(), np.int64)
    padded[:n] = ranks
    grid = padded.reshape(blocks, steps, LANES)

    state = np.full((blocks, LANES), LOWEST)
    words = np.zeros((steps, blocks, LANES), np.uint32)
    moved = np.zeros((steps, blocks, LANES), bool)
    states = np.zeros((blocks, parts, LANES), np.uint64)
    room = np.uint64(31 + 32 - PRECISION)
    for step in range(steps - 1, -1, -1):
        f, c = freq[grid[:, step]], start[grid[:, step]]
        full = state >= (f << room)
        words[step], moved[step] = state, full
        state = np.where(full, state >> WORD, state)
        whole = state // f
        state = (whole << np.uint64(PRECISION)) + (state - whole * f) + c
        if step % every == 0:
            states[:, step // every] = state
    order = moved.transpose(1, 0, 2)
    in_part = order.reshape(blocks * parts, -1).sum(1)
    offsets = np.concatenate([[0], np.cumsum(in_part)[:-1]])
    whole_ids = symbols[padded].astype("<u4").reshape(blocks, -1)
    checksums = np.array([zlib.crc32(block.tobytes()) for block in whole_ids], np.uint32)
    return Segment(n, steps, symbols.astype(np.uint32), freq, states.reshape(-1, LANES), offsets.astype(np.uint32), checksums, words.transpose(1, 0, 2)[order])


def decode(segment: Segment) -> np.ndarray:
    """The ids of a segment, every checkpoint decoded side by side."""
    if not segment.n_ids:
        return np.zeros(0, "<u4")
    freq, start = segment.frequencies, _starts(segment.frequencies)
    slots = np.repeat(np.arange(len(freq), dtype=np.int32), freq.astype(np.int64))
    blocks = len(segment.checksums)
    groups = len(segment.offsets)
    every = segment.steps * blocks // groups
    state, place = segment.states.copy(), segment.offsets.astype(np.int64)[:, None]
    words = np.append(segment.words, np.uint32(0)).astype(np.uint64)
    out = np.empty((groups, every, LANES), np.int32)
    mask = np.uint64((1 << PRECISION) - 1)
    for step in range(every):
        slot = state & mask
        out[:, step] = symbol = slots[slot.astype(np.int64)]
        state = freq[symbol] * (state >> np.uint64(PRECISION)) + slot - start[symbol]
        low = state < LOWEST
        ahead = np.cumsum(low, axis=1)
        state = np.where(low, (state << WORD) | words[np.minimum(place + ahead - 1, len(words) - 1)], state)
        place = place + ahead[:, -1:]
    ids = segment.symbols[out.reshape(blocks, -1)].astype("<u4")
    for number, block in enumerate(ids):
        if zlib.crc32(block.tobytes()) != segment.checksums[number]:
            raise DamagedSegment(f"block {number} does not match its checksum")
    return ids.reshape(-1)[: segment.n_ids]
