"""Toxicity by a weighted finite-state pattern grammar.

Five small transducers read a clause word by word, each adding to what the ones
before it found.  The insult transducer marks words with learned stems, the
threat transducer marks announced violence, and the target, negation and
reported-speech transducers mark whether such a match is aimed at somebody,
denied, or only quoted.  A clause counts by its matches and those marks, never
by a single word out of its clause.  Stems, their weights and what each kind of
match is worth are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.llm.tables import read_table

#: At most so many toxic and so many other labelled documents are used for learning.
TRAINING_TOXIC, TRAINING_OTHER = 2_500, 5_000
#: A document counts as toxic from this score on.
THRESHOLD = 0.3
#: A stem is the beginning of a word, of one of these lengths; shorter words are stems themselves.
STEM_LENGTHS = (4, 5, 6)
#: A stem must make up this many times as much of the words of toxic documents, and occur in so many of them.
LEAST_RATIO, LEAST_DOCUMENTS = 4.0, 3
#: Each stem is taken to have been seen this often before, as often in toxic documents as any word, so rare ones need more evidence.
PRIOR_OCCURRENCES = 20.0

# Function words of English, German, French and Spanish that mark a clause.
TARGETS = frozenset("you your he she they them her him du dich euch ihr sie er tu te toi vous ils elles tú usted ustedes ellos ellas".split())
NEGATIONS = frozenset("not no never nobody isn't aren't wasn't don't nicht kein keine nie niemand pas jamais personne nunca jamás nadie".split())
REPORTS = frozenset("said says wrote claimed called quoted sagte schrieb behauptete nannte dit écrit affirmé appelé dijo escribió afirmó llamó".split())
INTENTIONS = frozenset("will gonna shall werde werden vais va allons voy vamos".split())
VIOLENCE = frozenset("kill hurt destroy beat töten verletzen schlagen tuer blesser frapper matar herir golpear".split())

#: Words after a negation, and after an announced intention, that it still reaches.
REACH = 4
KINDS = ("plain", "aimed", "denied", "quoted", "threat")
#: Matches count by their weight in so many words.  Texts of fewer count as this long, so that one match doesn't fill them.
LEAST_WORDS = 50
#: What a match of each kind is worth before any labels are seen, and then what the worst clause is.
PRIOR_WORTH = np.array([1.0, 1.3, 0.3, 0.3, 1.3, 0.5])

_CLAUSE = re.compile(r"[^.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[\"“”«»]")
_QUOTES = frozenset("\"“”«»")


def stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if len(word) > n] + ([word] if len(word) <= STEM_LENGTHS[-1] else [])


@dataclass
class Match:
    """A hit of the insult or threat transducer, and what the later ones found about it."""

    at: int
    weight: float
    threat: bool = False
    marks: set = field(default_factory=set)

    def kind(self) -> str:
        return "denied" if "denied" in self.marks else "quoted" if "quoted" in self.marks else "threat" if self.threat else "aimed" if "aimed" in self.marks else "plain"


class Grammar:
    """The composed transducers with learned stem weights and worths."""

    def __init__(self, weights: dict[str, float], worth: np.ndarray | None = None, bias: float = -3.0):
        self.weights, self.bias = weights, bias
        self.worth = PRIOR_WORTH if worth is None else worth
        self._known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        known = self._known.get(word)
        if known is None:
            if len(self._known) > 500_000:
                self._known.clear()
            known = self._known[word] = max((self.weights.get(s, 0.0) for s in stems(word)), default=0.0)
        return known

    def _insults(self, words: list[str]) -> list[Match]:
        return [Match(i, w) for i, word in enumerate(words) if (w := self.weight(word))]

    @staticmethod
    def _threats(words: list[str], found: list[Match]) -> list[Match]:
        left, threats = 0, []
        for i, word in enumerate(words):
            if word in INTENTIONS:
                left = REACH
            elif left:
                left -= 1
                if word in VIOLENCE:
                    threats.append(Match(i, 3.0, threat=True))
        return found + threats

    @staticmethod
    def _aim(words: list[str], found: list[Match]) -> list[Match]:
        if any(word in TARGETS for word in words):
            for match in found:
                match.marks.add("aimed")
        return found

    @staticmethod
    def _deny(words: list[str], found: list[Match]) -> list[Match]:
        at = {match.at: match for match in found}
        left = 0
        for i, word in enumerate(words):
            if left and i in at:
                at[i].marks.add("denied")
            left = REACH if word in NEGATIONS else max(0, left - 1)
        return found

    @staticmethod
    def _quote(words: list[str], found: list[Match]) -> list[Match]:
        at = {match.at: match for match in found}
        quoting = reported = False
        for i, word in enumerate(words):
            if word in _QUOTES:
                quoting = not quoting
            reported = reported or word in REPORTS
            if i in at and quoting and reported:
                at[i].marks.add("quoted")
        return found

    def matches(self, clause: str) -> list[Match]:
        words = _WORD.findall(clause)
        found = self._threats(words, self._insults(words))
        return self._quote(words, self._deny(words, self._aim(words, found))) if found else []

    def features(self, text: str) -> tuple[np.ndarray, str | None]:
        """Match weights by kind, as a share of the whole text, the weight of its worst clause, and that clause.

        A text repeated many times has the same features, so length alone makes none toxic.
        """
        lowered, totals, worst, most = text.lower(), np.zeros(len(KINDS)), None, 0.0
        weight, words = self.weight, _WORD.findall(lowered)
        if any(weight(word) or word in VIOLENCE for word in set(words)):
            for clause in _CLAUSE.finditer(lowered):
                found = np.zeros(len(KINDS))
                for match in self.matches(clause.group()):
                    found[KINDS.index(match.kind())] += match.weight
                totals += found
                if (value := float(found @ PRIOR_WORTH[:-1])) > most:
                    worst, most = clause.group().strip(), value
        return np.log1p(np.append(totals * LEAST_WORDS / max(LEAST_WORDS, len(words)), most)), worst

    def score(self, features: np.ndarray) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, float(features @ self.worth) + self.bias))))


def _fit(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression that stays near the prior worths where labels say little."""
    x = np.column_stack([features, np.ones(len(features))])
    prior = np.append(PRIOR_WORTH, -3.0)
    beta, ridge = prior.copy(), np.append(np.ones(len(PRIOR_WORTH)), 0.05)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * (beta - prior)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return np.maximum(beta[:-1], 0.0), float(beta[-1])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each stem occurs in a document, with one checksum: in toxic documents the smallest of the words beside it, in others that of the text.

    Repeats between the same words count once.  The empty stem stands for all words.
    """
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = _WORD.findall((text or "").lower())
            whole = zlib.crc32((text or "").encode())
            found, times, seen = {}, Counter(), set()
            for i, word in enumerate(words):
                around = zlib.crc32(" ".join(words[max(0, i - 1): i + 2]).encode())
                if around in seen:
                    continue
                seen.add(around)
                beside = around if toxic else whole
                for stem in ["", *stems(word)]:
                    found[stem] = min(beside, found.get(stem, beside))
                    times[stem] += 1
            names = list(found)
            columns = [pa.array(names, pa.string()), pa.array(found.values(), pa.int64()), pa.array([toxic] * len(names), pa.int32()), pa.array([times[n] for n in names], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["stem", "beside", "toxic", "times"])


def learn(docs: DataFrame, labels: DataFrame, most_toxic: int = TRAINING_TOXIC, most_other: int = TRAINING_OTHER) -> Grammar:
    """Learns a grammar from the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null, which is ignored).  At
    most ``most_toxic`` and ``most_other`` of them are used, picked by a hash of
    the id; three in four teach the stems and the others what a match is worth.
    A stem counts by its share of all words, so one that clean documents hold
    now and then is still learned if toxic ones are full of it.  Toxic documents
    where it stands between the same words count as one, so copies teach
    nothing.  Without labels of both kinds no stem is learned and only threats
    count.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("pick"))
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return Grammar({})
    chosen = [known.where(f"toxic = {kind}").orderBy("pick").limit(most) for kind, most in ((1, most_toxic), (0, most_other))]
    # Bounded by the two limits.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    teaching = F.pmod(F.xxhash64("pick"), F.lit(4)) != 0
    contexts = sample.where(teaching).select("text", "toxic").mapInArrow(_contexts, "stem string, beside long, toxic int, times long")
    once = contexts.groupBy("stem", "beside", "toxic").agg(F.max("times").alias("times"))
    toxic, other = F.col("toxic") * F.col("times"), (1 - F.col("toxic")) * F.col("times")
    counts = once.groupBy("stem").agg(F.sum(toxic).alias("in_toxic"), F.sum(other).alias("in_other"), F.sum("toxic").alias("documents")).persist()
    words = counts.where("stem = ''").first()
    share = words["in_toxic"] / max(1, words["in_toxic"] + words["in_other"]) if words else 0.0
    if not 0 < share < 1:
        counts.unpersist()
        return Grammar({})
    ratio = (F.col("in_toxic") + PRIOR_OCCURRENCES * share) / (F.col("in_other") + PRIOR_OCCURRENCES * (1 - share)) * ((1 - share) / share)
    # The sample is bounded, and so are the stems.
    found = counts.where("stem != ''").where(F.col("documents") >= LEAST_DOCUMENTS).where(ratio >= LEAST_RATIO).select("stem", F.log(ratio).alias("weight")).collect()
    counts.unpersist()
    weights = {row["stem"]: row["weight"] for row in found}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(weights)
        for batch in batches:
            rows = [grammar.features(text or "")[0].tolist() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["toxic"]], ["features", "toxic"])

    rows = sample.where(~teaching).select("text", "toxic").mapInArrow(features, "features array<double>, toxic int").collect()
    if not rows:
        return Grammar(weights)
    worth, bias = _fit(np.array([row["features"] for row in rows]), np.array([row["toxic"] for row in rows], float))
    # The sample has more toxic documents than the labels do.
    share = min(most_toxic, totals[1]) / min(most_other, totals[0])
    return Grammar(weights, worth, bias - max(0.0, math.log(share * totals[0] / totals[1])))


def toxicity(grammar: Grammar, text: Column) -> Column:
    """``score`` from 0 to 1 and ``worst_clause`` of a whole text, as a struct; null and empty texts get the lowest score."""
    weights, worth, bias = grammar.weights, grammar.worth, grammar.bias

    @F.pandas_udf("score double, worst_clause string")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = Grammar(weights, worth, bias)
        for texts in batches:
            found = [own.features(t or "") for t in texts]
            yield pd.DataFrame({"score": [own.score(f) for f, _ in found], "worst_clause": [clause for _, clause in found]})

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fourth of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score below ``threshold``, with all their columns."""
    grammar = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(grammar, F.col("text"))["score"] < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents after learning from labels outside the held-out fourth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grammar = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(grammar, F.col("text")).alias("found"))
    return scored.select(
        "doc_id", "held_out", F.col("found.score").alias("score"), (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("found.worst_clause").alias("worst_clause"),
    )
