"""A hidden Markov language model, trained by Baum-Welch over the whole corpus.

Hidden states emit words.  The most frequent words are emitted as themselves;
any other word is emitted as one of a fixed number of endings, and within an
ending in proportion to its count.  So the model has a fixed size, while word
counts cover the whole vocabulary and never leave the executors.

Each pass computes expected state counts for every training text, adds them up
across partitions and re-estimates the model.  The first model comes from a
bounded sample.  Scoring uses the scaled forward recursion over the whole text,
so a score is its exact log-probability under the model.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.llm.tables import read_table
from goalscope.session import materialize, shared_output_dir

STATES = 8
#: Words with emissions of their own, and endings that share out the rest.
OWN_WORDS, ENDINGS = 16_384, 2_048
#: Words whose counts every worker holds; counts of rarer ones are joined.
HELD_WORDS = 262_144
LONGEST_HELD = 64
PASSES = 2
#: Long texts are trained on as runs of this many tokens, every run of them.
RUN_TOKENS = 256
#: The first model is fitted to the first run of so many texts.
FIRST_TEXTS, FIRST_ROUNDS = 3_000, 12
BATCH_TOKENS = 400_000
SMOOTHING = 0.1
#: Stands for the end of a text; words never hold a line feed.
END = b"\n"

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def tokens(text: str | None) -> list[bytes]:
    """Words in lower case as UTF-8, then the end.  Only ASCII white space separates words."""
    return (text or "").encode().translate(_LOWER).split() + [END]


def ending(word: bytes) -> int:
    """The emission class of a word without one of its own."""
    return OWN_WORDS + zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Words:
    """Word counts that every worker holds, most frequent first, with their emission classes."""

    known: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int

    def places(self, words: list[bytes]) -> np.ndarray:
        get = self.known.get
        return np.array([get(w, -1) for w in words], np.int64)

    def classes_of(self, places: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Emission class of each word, given its place in ``known`` or -1."""
        classes = np.append(self.classes, 0)[places]
        unknown = np.flatnonzero(places < 0)
        classes[unknown] = [ending(words[i]) for i in unknown.tolist()]
        return classes


@dataclass
class Model:
    """Start, transition and emission probabilities; ``emission`` has a row for each class."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class Runs:
    """Token sequences side by side, longest first, so that those that end drop out at the back."""

    def __init__(self, classes: np.ndarray, lengths: np.ndarray):
        self.classes = classes
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        self.starts = (np.cumsum(lengths) - lengths)[self.order]
        going = np.searchsorted(-self.lengths, -np.arange(self.lengths[0] if len(lengths) else 0), side="left")
        self.going = going

    def at(self, step: int) -> np.ndarray:
        return self.classes[self.starts[: self.going[step]] + step]


def log_likelihood(model: Model, runs: Runs) -> np.ndarray:
    """Natural log-probability of each sequence, by the scaled forward recursion."""
    found = np.zeros(len(runs.lengths))
    ahead = None
    for step in range(len(runs.going)):
        n = runs.going[step]
        prior = model.start if ahead is None else ahead[:n] @ model.transition
        ahead = prior * model.emission[runs.at(step)]
        scale = ahead.sum(1)
        ahead /= scale[:, None]
        found[:n] += np.log(scale)
    out = np.empty_like(found)
    out[runs.order] = found
    return out


def expected_counts(model: Model, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, transitions and emissions over all sequences."""
    states = len(model.start)
    ahead, scales, emitted = [], [], []
    for step in range(len(runs.going)):
        n = runs.going[step]
        emitted.append(model.emission[runs.at(step)])
        prior = model.start if not ahead else ahead[-1][:n] @ model.transition
        now = prior * emitted[-1]
        scales.append(now.sum(1)[:, None])
        ahead.append(now / scales[-1])
    moves, weights, classes = np.zeros((states, states)), [], []
    behind = np.ones((0, states))
    for step in range(len(runs.going) - 1, -1, -1):
        n = runs.going[step]
        now = np.ones((n, states))
        if len(behind):
            later = emitted[step + 1] * behind / scales[step + 1]
            moves += ahead[step][: len(later)].T @ later
            now[: len(later)] = later @ model.transition.T
        behind = now
        weights.append(ahead[step] * behind)
        classes.append(runs.at(step))
    starts = weights[-1].sum(0) if weights else np.zeros(states)
    weight, kind = (np.concatenate(x) if x else np.zeros((0, states)) for x in (weights, classes))
    emissions = np.stack([np.bincount(kind.astype(np.int64), weight[:, s], len(model.emission)) for s in range(states)], axis=1)
    return starts, moves * model.transition, emissions


def estimated(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray, overall: np.ndarray) -> Model:
    """The model that fits expected counts; ``overall`` class shares smooth the emissions."""
    start, move = starts + 1.0, moves + 1.0
    emission = emissions + 20.0 * overall[:, None]
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emission / emission.sum(0))


def _cut(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the runs that texts of these lengths are cut into."""
    return np.concatenate([[RUN_TOKENS] * (n // RUN_TOKENS) + ([n % RUN_TOKENS] if n % RUN_TOKENS else []) for n in lengths.tolist()] or [[]]).astype(np.int64)


def _first_model(texts: list[np.ndarray], overall: np.ndarray, states: int) -> Model:
    """States start as texts far from each other in their words, then learn from all of the sample."""
    rows = np.zeros((min(len(texts), 400), len(overall)), np.float32)
    for row, text in zip(rows, texts):
        np.add.at(row, text, 1)
    shape = np.sqrt(rows)
    shape /= np.maximum(np.linalg.norm(shape, axis=1, keepdims=True), 1e-9)
    chosen = [int(rows.sum(1).argmax())]
    while len(chosen) < states:
        chosen.append(int((shape @ shape[chosen].T).max(1).argmin()))
    near = (shape @ shape[chosen].T).argmax(1)
    emissions = np.stack([rows[near == s].sum(0) for s in range(states)], axis=1)
    model = estimated(np.ones(states), np.eye(states) * 50, emissions, overall)
    runs = Runs(np.concatenate(texts), np.array([len(t) for t in texts]))
    for _ in range(FIRST_ROUNDS):
        model = estimated(*expected_counts(model, runs), overall)
    return model


def _token_batches(batches: Iterator[pa.RecordBatch], words: Words) -> Iterator[tuple]:
    """Row ids, tokens, their places, classes and the texts' lengths, some hundred thousand tokens at a time."""

    def packed(ids: list, texts: list[list[bytes]]) -> tuple:
        flat = [w for text in texts for w in text]
        places = words.places(flat)
        return ids, flat, places, words.classes_of(places, flat), np.array([len(t) for t in texts])

    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id.as_py())
            texts.append(tokens(text.as_py()))
            size += len(texts[-1])
            if size >= BATCH_TOKENS:
                yield packed(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield packed(ids, texts)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``word``, ``n``.  Null texts are a lone end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        flushed = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch["text"]:
                found.update(tokens(text.as_py()))
                if len(found) > 400_000:
                    yield flushed()
                    found.clear()
        yield flushed()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _held(counts: DataFrame) -> Words:
    """The most frequent words, bounded by HELD_WORDS and LONGEST_HELD."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.length("word") <= LONGEST_HELD).orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    ranked = sorted(zip(top["word"].to_pylist(), top["n"].to_pylist()), key=lambda x: (-x[1], x[0]))
    known = {word: at for at, (word, _) in enumerate(ranked)}
    classes = np.array([at if at < OWN_WORDS else ending(word) for word, at in known.items()], np.int64)
    return Words(known, np.array([n for _, n in ranked], np.int64), classes, total, distinct)


def _ending(word: Column) -> Column:
    return F.lit(OWN_WORDS) + F.pmod(F.crc32(F.substring(word, -3, 3)), F.lit(ENDINGS))


def train(docs: DataFrame, counts: DataFrame, words: Words, states: int = STATES, passes: int = PASSES) -> Model:
    """Fits a model to all texts of ``docs`` (``doc_id``, ``text``)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(words)
    size = OWN_WORDS + ENDINGS
    overall = np.full(size, 1e-3)
    overall[: min(OWN_WORDS, len(words.counts))] += words.counts[:OWN_WORDS]
    own = F.broadcast(spark.createDataFrame([(w,) for w, at in words.known.items() if at < OWN_WORDS] or [(b"",)], "word binary"))
    for row in counts.join(own, "word", "left_anti").groupBy(_ending(F.col("word")).alias("class")).agg(F.sum("n").alias("n")).collect():
        overall[row["class"]] += row["n"]
    overall /= overall.sum()

    def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, classes, lengths in _token_batches(batches, shared.value):
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays([pa.array([classes[a: a + min(n, RUN_TOKENS)] for a, n in zip(starts, lengths)], pa.list_(pa.int64()))], ["run"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_TEXTS)
    sample = docs.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "text").mapInArrow(first_runs, "run array<long>")
    texts = [np.array(row["run"]) for row in sample.limit(FIRST_TEXTS).collect()]
    if not texts:
        return Model(np.full(states, 1 / states), np.full((states, states), 1 / states), np.repeat(overall[:, None], states, 1))
    model = _first_model(sorted(texts, key=lambda t: (-len(t), t.tolist())), overall, states)

    names = [f"s{s}" for s in range(states)]
    for _ in range(passes):
        current = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            starts, moves, emissions = np.zeros(states), np.zeros((states, states)), np.zeros((size, states))
            for _, _, _, classes, lengths in _token_batches(batches, shared.value):
                for total, part in zip((starts, moves, emissions), expected_counts(current.value, Runs(classes, _cut(lengths)))):
                    total += part
            # Classes first, then one row for each state's moves, then the starts.
            rows = np.vstack([emissions, moves, starts])
            used = np.flatnonzero(rows.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(rows[used, s]) for s in range(states)]], ["row", *names])

        added = docs.select("doc_id", "text").mapInArrow(expect, "row long, " + ", ".join(f"{n} double" for n in names))
        rows = np.zeros((size + states + 1, states))
        for row in added.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():
            rows[row["row"]] = row[1:]
        model = estimated(rows[-1], rows[size:-1], rows[:size], overall)
    return model


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, words: Words) -> DataFrame:
    """Log10 probabilities of whole texts under the model and under word counts alone.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``,
    one row for each row of ``docs``.
    """
    spark = docs.sparkSession
    own = F.broadcast(spark.createDataFrame([(w,) for w, at in words.known.items() if at < OWN_WORDS] or [(b"",)], "word binary"))
    in_ending = np.full(ENDINGS, SMOOTHING)
    rest = counts.join(own, "word", "left_anti").groupBy(_ending(F.col("word")).alias("class"))
    for row in rest.agg(F.sum(F.col("n") + F.lit(SMOOTHING)).alias("n")).collect():
        in_ending[row["class"] - OWN_WORDS] += row["n"]
    shared, fitted = spark.sparkContext.broadcast(words), spark.sparkContext.broadcast((model, np.log10(in_ending)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, (own_model, ending_logs) = shared.value, fitted.value
        logs = np.log10(held.counts + SMOOTHING)
        number = TaskContext.get().partitionId() << 40
        for ids, flat, places, classes, lengths in _token_batches(batches, held):
            likely = log_likelihood(own_model, Runs(classes, lengths)) / math.log(10)
            known, ending = places >= 0, classes >= OWN_WORDS
            count_log = np.where(known, logs[places] if len(logs) else 0.0, 0.0)
            within = np.where(ending, count_log - ending_logs[np.maximum(classes - OWN_WORDS, 0)], 0.0)
            starts = np.cumsum(lengths) - lengths
            total = lambda x: np.add.reduceat(x, starts)
            unknown = np.flatnonzero(~known)
            cuts = np.searchsorted(unknown, np.append(starts, len(flat)))
            rare = [list(Counter([flat[i] for i in unknown[a:b].tolist()]).items()) for a, b in zip(cuts, cuts[1:])]
            columns = [ids, np.arange(number, number + len(ids)), lengths, total(known.astype(np.int64)), total(count_log), likely + total(within), rare]
            number += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SCORED.types)], schema=SCORED)

    path = shared_output_dir(spark, "scored-texts")
    docs.select("doc_id", "text").mapInArrow(score, SCORED_DDL).write.parquet(path)
    scored = spark.read.schema(SCORED_DDL).parquet(path)
    # Only words too rare to be held are joined, so no key is frequent.
    rare = scored.select("row", F.explode("rare").alias("one")).select("row", "one.word", "one.times").join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("more"),
    )
    all_log = math.log10(words.total + SMOOTHING * (words.distinct + 1))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("count_log") + more - F.col("n_tokens") * F.lit(all_log)).alias("base_score"), (F.col("likely") + more).alias("score"),
    )


SCORED = pa.schema([
    ("doc_id", pa.int64()), ("row", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("count_log", pa.float64()),
    ("likely", pa.float64()), ("rare", pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))),
])
SCORED_DDL = "doc_id long, row long, n_tokens long, n_known long, count_log double, likely double, rare array<struct<word: binary, times: long>>"


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by a checksum of the id, that the model never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on nine tenths of all documents and scores every one.

    Null and empty texts are scored as an end alone.
    """
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    training = docs.where(~held_out(F.col("doc_id")))
    counts = materialize(count_words(training))
    words = _held(counts)
    scored = score_texts(docs, train(training, counts, words), counts, words)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")
