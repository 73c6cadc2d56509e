"""Column expressions on whole texts, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words; every other character belongs to a word.
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; empty for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda w: w != "")


def shingle_hashes(text: Column, length: int) -> Column:
    """A 64-bit hash for each run of ``length`` words, or one for all words of a shorter text."""
    hashed = F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))

    def of(h: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(h) - length),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(length)]),
        )
        return F.when(F.size(h) >= length, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    # Bound as a lambda variable, so the words are hashed once however often ``of`` names them.
    return F.flatten(F.transform(F.array(hashed), of))
