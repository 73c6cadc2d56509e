"""Finds stretches of a text that repeat the same words over and over.

Every periodic run holds a Lyndon word of its period's length, for one of the
two orders of the words.  So the longest Lyndon words at all places are the
candidates, and common extensions in both directions show how far each repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalscope.llm.batches import numbered_pieces, text_slices
from goalscope.llm.suffix_tree import CommonExtensions, SuffixTree

LEAST_WORDS = 6
LEAST_REPEATS = 4


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last, the next one with a lesser rank; the last place has the least."""
    after, open_places = [0] * (len(rank) - 1), []
    for place, value in enumerate(rank.tolist()):
        while open_places and open_places[-1][1] > value:
            after[open_places.pop()[0]] = place
        open_places.append((place, value))
    return np.array(after, np.int64)


def sequence_runs(symbols: list[int], least_length: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows of start, length and smallest period of all maximal runs, by start, then period.

    ``symbols`` are positive numbers.  A run has at least ``least_length``
    symbols and ``least_repeats`` (2 or more) times its period.
    """
    size = len(symbols)
    if size < least_length:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(symbols)
    order, turns = tree.tour()
    forwards = CommonExtensions(order, turns)
    backwards = CommonExtensions(*SuffixTree(symbols[::-1]).tour())
    other = np.empty_like(order)
    other[tree.tour(backwards=True)[0]] = np.arange(size + 1)

    first = np.tile(np.arange(size), 2)
    second = np.concatenate([_next_smaller(forwards.rank), _next_smaller(other)])
    inside = second < size
    first, second = first[inside], second[inside]
    before, period = backwards(size - first, size - second), second - first
    length = before + period + forwards(first, second)
    runs = np.stack([first - before, period, length], axis=1)
    return np.unique(runs[length >= np.maximum(least_length, least_repeats * period)], axis=0)[:, [0, 2, 1]]


def repeating_stretches(codes: np.ndarray, text: np.ndarray, least_length: int, least_repeats: int) -> list[tuple[int, int]]:
    """Stretches of words, as start and end, outside which there can't be a run.

    A run repeats each three neighbouring words inside it, so words that
    belong to no such repeated three are ruled out, again and again within what is left.
    """
    needed = min(max(least_length, least_repeats) - 2, least_repeats - 1)
    at, stretch = np.arange(len(codes)), text
    while True:
        word, of = codes[at].astype(np.uint64), stretch.astype(np.uint64)
        key = ((word[:-2] * np.uint64(0x9E3779B97F4A7C15) + word[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + word[2:]) * np.uint64(0x165667B19E3779F9) + of[2:]
        _, place, count = np.unique(key, return_inverse=True, return_counts=True)
        repeats = (count[place] >= needed) & (stretch[:-2] == stretch[2:])
        kept = np.zeros(len(at), bool)
        for shift in range(3):
            kept[shift:len(at) - 2 + shift] |= repeats
        left, of = at[kept], stretch[kept]
        stretch = np.concatenate([[0], np.cumsum((np.diff(left) != 1) | (np.diff(of) != 0))])[:len(left)]
        long = np.bincount(stretch)[stretch] >= least_length
        left, stretch = left[long], stretch[long]
        # What is ruled out only saves time, so stop once it gets little.
        done = len(left) >= 0.95 * len(at)
        at = left
        if done or len(at) < least_length:
            break
    starts = np.flatnonzero(np.diff(stretch, prepend=-1))
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(starts, [*starts[1:], len(at)])]


def _text_runs(starts: np.ndarray, codes: np.ndarray, least_length: int, least_repeats: int) -> list[list[np.ndarray]]:
    """Runs of each text, given where its words start and all words' numbers."""
    found: list[list[np.ndarray]] = [[] for _ in starts[1:]]
    if len(codes) >= least_length:
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        for a, b in repeating_stretches(codes, text, least_length, least_repeats):
            symbols = np.unique(codes[a:b], return_inverse=True)[1] + 1
            runs = sequence_runs(symbols.tolist(), least_length, least_repeats)
            if len(runs):
                found[text[a]].append(runs + [a - starts[text[a]], 0, 0])
    return found


def _kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Places of the words that no run holds behind its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.flatnonzero(np.cumsum(edges[:n]) == 0)


RUNS = "array<struct<start: long, length: long, period: long>>"


def find_runs(docs: DataFrame, least_length: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Periodic runs of every whole text: ``doc_id``, ``runs`` and ``collapsed``.

    Words lie between ASCII white space and are numbered from 0.  ``runs``
    lists start, length and smallest period of each maximal run of at least
    ``least_length`` words and ``least_repeats`` periods, by start, then period.
    ``collapsed`` is the text without the words that a run repeats, with one
    space between words.

    A null or empty text has no runs and an empty ``collapsed``.  A repeated
    row is searched again, an empty table gives an empty one, and other columns
    are ignored.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            starts, numbers, pieces = numbered_pieces(part["text"])
            words = pieces.to_pylist()
            real = numbers != pieces.index("").as_py()
            starts, numbers = np.concatenate([[0], np.cumsum(real)])[starts], numbers[real]
            all_runs, collapsed = [], []
            for a, b, found in zip(starts[:-1], starts[1:], _text_runs(starts, numbers, least_length, least_repeats)):
                own = numbers[a:b]
                runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
                if found:
                    own = own[_kept_words(len(own), runs)]
                all_runs.append(runs)
                collapsed.append(" ".join([words[i] for i in own.tolist()]))
            flat = np.concatenate(all_runs)
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in all_runs])]), pa.int32())
            structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(run_type))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed)], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def _most_repeated(runs: Column) -> Column:
    """The run with the most periods, the first of equal ones; null without runs."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, nothing, lambda best, run: F.when(better(best, run), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repeated run, and digests of all runs and of the collapsed text."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = find_runs(docs).withColumn("most", _most_repeated(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
