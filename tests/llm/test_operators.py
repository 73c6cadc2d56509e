"""Operators on small made-up tables with nulls, empty texts, ties, repeats and extra columns."""

from __future__ import annotations

import hashlib
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from goalscope.llm import byte_bpe, fingerprints, jaccard, language_model, licenses, mixing, neighbours, token_files, toxicity, warc
from goalscope.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, block long"
LONG = " ".join(f"word{i * i % 997}" for i in range(9000))
BASE = " ".join(f"w{i}" for i in range(100))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "  \n", "one", "One", BASE, BASE.upper(), BASE + " more", BASE[:200], LONG, "a b c d e f", "a b c d e g", "Released under the MIT License."]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files(spark, docs, none):
    path = tempfile.mkdtemp() + "/ids"
    token_files.write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"))
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    start = 0
    for row, text in zip(token_files.read_tokens(spark, path).orderBy("doc_id").collect(), [r["text"] for r in docs.orderBy("doc_id").collect()]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_tokens(none, path + "-none", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_tokens(spark, path + "-none").count() == 0


def test_byte_tokens_decode_to_the_text(docs, none):
    rank_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in byte_bpe.token_digests(docs, rank_file).collect():
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
    assert byte_bpe.token_digests(none, rank_file).count() == 0


def test_similar_groups_equal_brute_force(docs, none):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.linked_groups(docs).collect()}
    assert found == {i: (len(sets[i]), smallest[i]) for i in sets}
    assert jaccard.linked_groups(none).count() == 0


def test_rows_that_share_an_id_or_have_none_are_documents_too(spark):
    rows = [(7, BASE), (7, BASE), (None, BASE), (None, "only this one says so"), (3, None), (3, ""), (9, BASE + " more"), (2, "x y z")]
    kept = jaccard.keep_first_of_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, BASE), (None, "only this one says so"), (3, None), (3, ""), (2, "x y z")], key=str)


def test_near_copies_meet_without_all_pairs(spark):
    # Made-up copies of one text with 1 to 40 words of their own: those near enough link with it, and the others with nothing.
    base = [f"w{i}" for i in range(150)]
    copies = [(i, " ".join([f"own{i}-{j}" for j in range(1 + i % 40)] + base[1 + i % 40:])) for i in range(200)]
    docs = spark.createDataFrame([*copies, (999, " ".join(base))], "doc_id long, text string").repartition(4)
    sets = {i: {tuple(words[j: j + 5]) for j in range(146)} for i, words in ((i, text.split()) for i, text in [*copies, (999, " ".join(base))])}
    near = {i for i, own in sets.items() if 100 * len(own & sets[999]) >= 80 * len(own | sets[999])}
    found = {r["doc_id"]: r["component_id"] for r in jaccard.linked_groups(docs).collect()}
    assert 50 < len(near) < 150 and found == {i: min(near) if i in near else i for i in sets}


def test_sets_that_differ_in_their_rarest_shingles_link(spark):
    # Made-up words. The two long texts have 11 words of their own each, and each shared word also starts short texts' lists.
    shared = [f"shared{i}" for i in range(89)]
    long = [(0, " ".join([f"first{i}" for i in range(11)] + shared)), (1, " ".join([f"second{i}" for i in range(11)] + shared))]
    short = [(10 + 89 * step + i, f"{word} {shared[(i + step) % 89]}") for step in range(1, 13) for i, word in enumerate(shared)]
    docs = spark.createDataFrame(long + short, "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["component_id"] for r in jaccard.linked_groups(docs, length=1).collect()}
    assert found == {i: 0 if i == 1 else i for i, _ in long + short}


def test_shingle_sets_tell_texts_apart_as_words_do():
    texts = [None, "", " ", "a", "A", "a b", "a b c d e f", "A B\tc d\x0be\nf ", "é É x", "x" * 8, "x" * 9, "x" * 64, "x" * 65, "y" * 65, "a\x00", "a\u00a0b c"]
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))) for t in texts]
    sets = [own.tobytes() for own in jaccard.shingle_sets(pa.array(["before", *texts]).slice(1), 5)]
    assert [len(own) // 8 for own in sets] == [max(1, len(w) - 4) if w else 0 for w in words]
    assert len(set(sets)) == len(set(words)) == len(set(zip(sets, words)))


def test_lists_that_span_batches_keep_every_link(spark):
    # Made-up near copies: each differs from the base in one word, so all link with it and most with each other.
    copies = [(i, " ".join(f"w{j}" if j != i % 90 else f"other{i}" for j in range(100))) for i in range(300)]
    others = [(1000 + i, " ".join(f"v{i}-{j}" for j in range(20))) for i in range(50)]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string").repartition(5)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, "7")
    try:
        found = {r["doc_id"]: r["component_id"] for r in jaccard.linked_groups(docs).collect()}
    finally:
        spark.conf.unset(setting)
    assert found == {i: 0 if i < 1000 else i for i, _ in copies + others}


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((300, 16)).round(3)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=5, share=60.0).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 300, 50):
        scores = unit @ unit[query]
        scores[query] = -9
        assert [r["vec_id"] for r in found if r["query_id"] == query] == np.lexsort((np.arange(300), -scores.round(12)))[:5].tolist()
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_equal_vectors_go_by_id():
    chance = np.random.default_rng(6)
    for size in [61, 62, 63] * 30:
        vectors = chance.standard_normal((size, 24))
        equal = chance.choice(np.arange(1, size), 9, replace=False)
        vectors[equal] = vectors[0] + 0.01
        found = list(neighbours.nearest_in_forest(np.arange(size), vectors, np.array([0]), vectors[:1], 5, 60.0))
        assert [row[1] for row in found] == sorted(equal.tolist())[:5]


def test_small_forests_find_all_neighbours_there_are():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 5, 6, 7, 20, 35, 36, 60, 120, 200):
        vectors = rng.standard_normal((n, 16))
        # Near copies fill the closest ranges of every tree.
        vectors[: n // 20 + 2] = vectors[0] + rng.standard_normal((len(vectors[: n // 20 + 2]), 16)) * 1e-6
        ids = np.arange(n)
        found = list(neighbours.nearest_in_forest(ids, vectors, ids, vectors, 5, neighbours.CANDIDATE_SHARE))
        assert np.bincount([q for q, _, _ in found], minlength=n).tolist() == [min(5, n - 1)] * n


def test_archives_refer_to_the_largest_equal_page(spark):
    rows = [(1, "http://a", "x" * 2000, 5), (2, None, "x" * 2000, 5), (3, "http://c", "short", 5), (4, "http://d", "short", 5), (5, "http://e", None, 5)]
    path = tempfile.mkdtemp() + "/warc"
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string, payload long"), path)
    found = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.resolve_revisits(spark, path).collect()}
    assert found == {1: (2000, "revisit", 2), 2: (2000, "response", None), 3: (5, "response", None), 4: (5, "response", None), 5: (0, "response", None)}
    heads = warc.read_archives(spark, path, ["record_type", "target_uri"])
    assert [r["target_uri"] for r in heads.where("record_type = 'revisit'").collect()] == ["http://a"]


def test_mix_meets_its_targets(spark, none):
    rows = [(i, " ".join(["w"] * (50 + i % 300)), "en", ["a", "b", "c", None][i % 4], 0, 1, 1) for i in range(800)]
    table = spark.createDataFrame(rows, SCHEMA)
    sizes, spans = mixing.mix_sources(table, block_words=32)
    targets = {r["source"]: r["target"] for r in sizes.select("source", "target").distinct().collect()}
    taken = {r["source"]: r["n"] for r in spans.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    assert all(abs(taken[s] - t) < 0.02 * t for s, t in targets.items())
    most = spans.groupBy("doc_id").agg(F.sum("n_words").alias("n")).join(sizes, "doc_id").where(F.col("n") > 3 * F.col("size"))
    assert most.count() == 0
    mixed = mixing.mixed_documents(table, block_words=32)
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mixed_documents(none).count() == 0


def _broadcast_rows(plan):
    """Rows of each table that an executed plan sent to every executor."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _broadcast_rows(plan.executedPlan())
    if "QueryStage" in name:
        return _broadcast_rows(plan.plan())
    own = [plan.metrics().apply("numOutputRows").value()] if name == "BroadcastExchange" else []
    return own + [n for i in range(plan.children().size()) for n in _broadcast_rows(plan.children().apply(i))]


def test_mix_sends_neither_slots_nor_blocks_to_the_driver(spark):
    rows = [(i, " ".join(["w"] * 1000), "en", "abc"[i % 3], 0, 1, 1) for i in range(60)]
    _, spans = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=2, shard_slots=1000)
    assert len(spans.collect()) > 20_000
    assert max(_broadcast_rows(spans._jdf.queryExecution().executedPlan()), default=0) < 1000


def test_mixed_texts_send_neither_slots_nor_blocks_to_the_driver(spark):
    rows = [(i, " ".join(["w"] * 1000), "en", "abc"[i % 3], 0, 1, 1) for i in range(60)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, SCHEMA), block_words=2, shard_slots=1000)
    assert mixed.collect()
    assert max(_broadcast_rows(mixed._jdf.queryExecution().executedPlan()), default=0) < 1000


def test_mix_keeps_rows_whose_id_is_null_or_repeats(spark):
    # Each word names its row, and one source alone is taken exactly once.
    texts = [" ".join(f"r{i}w{j}" for j in range(50 + i)) for i in range(12)]
    rows = [([None, 7, i][i % 3], text, "en", "a", len(text), 1, 1) for i, text in enumerate(texts)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, SCHEMA), block_words=32).collect()
    assert sorted(word for row in mixed for word in row["text"].split()) == sorted(word for text in texts for word in text.split())
    assert {(row["doc_id"], row["text"].split("w")[0]) for row in mixed} == {(row[0], f"r{i}") for i, row in enumerate(rows)}


def test_fingerprints(docs):
    own = fingerprints.fingerprint(F.col("text"), scale=1)
    kept = {r["doc_id"]: r["f"] for r in docs.select("doc_id", own.alias("f")).collect()}
    assert kept[0] == kept[1] == kept[2] == [] and kept[3] == kept[4] and kept[5] == kept[6] and len(kept[5]) == 96
    pair = docs.where("doc_id = 5").select(own.alias("a")).crossJoin(docs.where("doc_id = 9").select(own.alias("b")))
    both = fingerprints.merge(F.col("a"), F.col("b"), scale=1)
    assert pair.select(fingerprints.containment(F.col("a"), both), fingerprints.likeness(F.col("a"), F.col("b"))).first()[:] == (1.0, 0.0)


def test_toxic_words_are_learned_and_denials_count_less(spark, none):
    # Made-up insults and labels.
    name = lambda i: "".join(chr(97 + int(digit)) for digit in str(i))
    texts = [f"You are {name(i)} blorghead{name(i % 5)} here." if i % 3 == 0 else f"It is a fine {name(i)} day." for i in range(300)]
    rows = [(i, text, "en", "a", 0, 1, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    kept = toxicity.remove_toxic(docs, labels)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(300) if i % 3]
    grammar = toxicity.Grammar({"blorg": 4.0})
    score = lambda text: grammar.score(grammar.features(text)[0])
    assert score("you are a blorghead") > score("you are not a blorghead") > score("") and score("he said \"blorghead\"") < score("blorghead")
    assert toxicity.remove_toxic(none, labels.limit(0)).count() == 0


def test_length_alone_makes_no_text_toxic():
    # Made-up insult.
    grammar = toxicity.Grammar({"blorg": 2.0})
    text = "It is a fine day and nobody minds. " * 20 + "What a blorg. "
    score = lambda text: grammar.score(grammar.features(text)[0])
    assert score(text * 100) == pytest.approx(score(text)) and score(text) < toxicity.THRESHOLD
    assert score("You blorg, you blorg, blorg. " * 20) > score(text)


def test_words_that_clean_texts_hold_now_and_then_are_learned(spark):
    # Texts and labels are made up for the test: toxic texts are full of "blorg", and every fourth clean one has it once.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        text = [f"w{''.join(chr(97 + c) for c in rng.integers(0, 26, 2))}" for _ in range(80)]
        for at in rng.choice(80, 8 if i % 8 == 0 else int(i % 8 == 1 or i % 8 == 5), replace=False):
            text[at] = "blorg"
        rows.append((i, " ".join(text), int(i % 8 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn(table, table.where("doc_id < 300"))
    found = {i for i, text, _ in rows[300:] if grammar.score(grammar.features(text)[0]) >= toxicity.THRESHOLD}
    assert found == {i for i, _, toxic in rows[300:] if toxic}


def test_language_model_beats_word_counts(spark, none):
    rows = [(i, " ".join(["ba be bi bo", "xu xe xi xo"][i % 2].split()[(i * j) % 4] for j in range(60)), "en", "a", 0, 1, 1) for i in range(200)] + [(999, None, "en", "a", 0, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text")
    counts = language_model.count_words(docs)
    words = language_model._held(counts)
    scored = language_model.score_texts(docs, language_model.train(docs, counts, words, states=2, passes=1), counts, words).collect()
    assert len(scored) == 201 and sum(r["score"] for r in scored) > sum(r["base_score"] for r in scored)
    c, total, distinct = 201, 200 * 60 + 201, 7
    assert next(r["base_score"] for r in scored if r["doc_id"] == 999) == pytest.approx(np.log10((c + 0.1) / (total + 0.1 * (distinct + 1))))


def test_licenses(docs, none):
    found = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(docs).collect()}
    assert {i for i, name in found.items() if name} == {12} and found[12] == "MIT"
    assert licenses.scan_licenses(none).count() == 0


@pytest.mark.parametrize("text, expected", [
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
     "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
     "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ["AGPL-3.0"]),
    ("Licensed under the Apache License, Version 1.1.", ["Apache-1.1"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.", ["CC-BY-4.0", "CC-BY-SA-4.0"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
     "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
     "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
     "documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
     "contributors may be used to endorse or promote products derived from this software", ["BSD-3-Clause"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
     "copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("SPDX-License-Identifier: CC0-1.0", ["CC0-1.0"]),
    ("Released under the MIT License.", ["MIT"]),
    ("The general public may license this version.", []),
    ("This code is not licensed under the MIT License.", []),
    ("It isn't released under the MIT License.", []),
    ("It is not mine. Released under the MIT License.", ["MIT"]),
    ("Boost Software License - Version 1.0 - August 17th, 2003 Permission is hereby granted, free of charge, to any person or organization "
     "obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
     "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the "
     "Software is furnished to do so, all subject to the following:", ["BSL-1.0"]),
    ("Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\"). ANY USE, "
     "REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.", ["EPL-2.0"]),
    ("Creative Commons Attribution 4.0 International Public License By exercising the Licensed Rights (defined below), You accept and agree to be "
     "bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License (\"Public License\").", ["CC-BY-4.0"]),
    ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> Everyone is permitted "
     "to copy and distribute verbatim copies of this license document, but changing it is not allowed.", ["GPL-3.0"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc. 51 Franklin Street, Fifth "
     "Floor, Boston, MA 02110-1301 USA Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not "
     "allowed.", ["LGPL-2.1"]),
    ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", ["Apache-2.0"]),
])
def test_related_licenses_are_told_apart(text, expected):
    known = [(name, licenses.parts(template)) for name, templates in licenses.TEMPLATES.items() for template in templates]
    found = licenses.scan_text(licenses.words(f"Some words before. {text} And some after."), known)
    assert sorted(match[2] for match in found) == expected
