"""Periodic runs against a comparison of every word with the one a period further."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from goalscope.llm import periodic_runs
from goalscope.llm.suffix_tree import CommonExtensions, SuffixTree


def plain_runs(words, least_length=6, least_repeats=4):
    found = set()
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_length, least_repeats * period):
                if not any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                    found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _random_words(chance):
    kinds, n = chance.choice([1, 2, 3, 8]), chance.randrange(60)
    words = [chance.randrange(kinds) + 1 for _ in range(n)]
    if n > 4 and chance.random() < 0.5:
        start, period = chance.randrange(n), chance.randrange(1, 6)
        words = [words[i] if i < start + period else words[start + (i - start) % period] for i in range(n)]
    return words


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (3, 3)])
def test_runs_of_random_sequences(least):
    chance = random.Random(17)
    for _ in range(600):
        words = _random_words(chance)
        assert [tuple(run) for run in periodic_runs.sequence_runs(words, *least).tolist()] == plain_runs(words, *least)


def test_ruled_out_words_hold_no_run():
    chance = random.Random(19)
    texts = [_random_words(chance) for _ in range(500)]
    starts = np.cumsum([0, *map(len, texts)])
    found = periodic_runs._text_runs(starts, np.array([word for text in texts for word in text]), 6, 4)
    for text, runs in zip(texts, found):
        assert [tuple(run) for part in runs for run in part.tolist()] == plain_runs(text)


def test_suffixes_are_sorted_and_extensions_exact():
    chance = random.Random(23)
    for _ in range(200):
        text = _random_words(chance)
        tree = SuffixTree(text)
        order, turns = tree.tour()
        ended = [*text, 0]
        assert order.tolist() == sorted(range(len(ended)), key=lambda i: ended[i:])
        assert tree.tour(backwards=True)[0].tolist() == sorted(range(len(ended)), key=lambda i: [-x if x else -99 for x in ended[i:]])
        if len(text) > 1:
            first, second = np.array([chance.sample(range(len(ended)), 2) for _ in range(20)]).T
            agree = [next(k for k in range(len(ended)) if ended[a + k] != ended[b + k]) for a, b in zip(first, second)]
            assert CommonExtensions(order, turns)(first, second).tolist() == agree


def test_report_equals_the_plain_search(spark):
    # Made-up texts that repeat words, phrases and lines.
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x\ta\na  a a a a y", "a b " * 9 + "c " * 7, "u v " * 8, " ".join(f"w{i % 150}" for i in range(1500)), "A a A a A a A a", "one two three " * 4]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "b " * 6, 1), (3, "a", 1)], "doc_id long, text string, runs long")
    rows = periodic_runs.run_report(docs).collect()
    assert len(rows) == len(texts) + 2
    found = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert found[None][:4] == (1, 0, 6, 1)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        most = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        digests = ["".join("%d,%d,%d\n" % run for run in runs), " ".join(w for j, w in enumerate(words) if j not in dropped)]
        assert found[i] == (len(runs), *most, 1000 * most[1] // most[2] if runs else None, *[hashlib.sha256(x.encode()).hexdigest() for x in digests])
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
