"""License scans by patience alignment.

A text is aligned with each license template: words that occur once in both are
anchors, the longest run of anchors in the same order is kept, and the gaps
between them are aligned in the same way.  The share of the template's words
that find a partner is its coverage.  Phrases that tell licenses apart, such as
a version, must be found word for word, and each stretch of text counts for the
one license that explains most of its words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.llm.tables import read_table

#: Share of a template's words that must be found, in order.
COVERAGE = 0.8

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CLAUSES = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution."
)

# Public wording of common license notices and short licenses, by SPDX name.  What stands in {{ }} tells a license from its
# relatives, so it must be found word for word.  Long license texts are known by how they begin.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the {{Apache License, Version 2.0}} (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "{{Apache License Version 2.0}}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "Apache-1.1": [
        _BSD + _BSD_CLAUSES + " 3. The {{end-user documentation included with the redistribution}}, if any, must include the following acknowledgment",
    ],
    "MIT": [
        "Released under the {{MIT License}}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [
        _BSD + _BSD_CLAUSES + " 3. Neither the name of the copyright holder nor the {{names of its contributors may be used to endorse or promote products}}",
    ],
    "BSD-4-Clause": [
        _BSD + _BSD_CLAUSES + " 3. All {{advertising materials mentioning features or use of this software}} must display the following acknowledgement"
        " 4. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "{{provided that the above copyright notice}} and this permission notice appear in all copies",
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, {{subject to the following restrictions}}",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any {{person or organization obtaining a copy}} of the software and accompanying documentation "
        "covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative "
        "works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}.",
        "{{Mozilla Public License Version 2.0}} 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
        "contributes to the creation of, or owns Covered Software.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has {{waived all copyright and related or neighboring rights}} to this work"],
    "Unlicense": ["This is {{free and unencumbered software}} released into the public domain."],
}

# What licenses are called where a text only names them.
_NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "Unlicense": ["Unlicense"],
} | {
    f"{short}-{version}": [f"{name}{between}{version}" for between in (" ", " version ", " v", " v. ")]
    for short, name, versions in (("MPL", "Mozilla Public License", ("1.1", "2.0")), ("EPL", "Eclipse Public License", ("1.0", "2.0")))
    for version in versions
}


def _add_eclipse() -> None:
    for version in ("1.0", "2.0"):
        TEMPLATES[f"EPL-{version}"] = [
            "{{Eclipse Public License - v " + version + "}} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\"). "
            "ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.",
        ]


def _add_gnu() -> None:
    """GNU notices and beginnings of the licenses, which differ only in the license's name and version."""
    kinds = (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")), ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",)))
    for short, kind, versions in kinds:
        name = f"GNU {kind} Public License"
        for version in versions:
            written = {version, version.removesuffix(".0")}
            TEMPLATES[f"{short}-{version}"] = [
                "This program is free software: you can redistribute it and/or modify it under the terms of the {{" + name + "}} as published "
                "by the Free Software Foundation, either {{version " + v + "}} of the License, or (at your option) any later version."
                for v in sorted(written)
            ] + [
                "{{" + name + " Version " + v + "}}, Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute "
                "verbatim copies of this license document, but changing it is not allowed."
                for v in sorted(written)
            ]
            _NAMES[f"{short}-{version}"] = [
                called for v in sorted(written)
                for called in (f"{name} version {v}", f"{name} v{v}", f"{name} {v}", f"version {v} of the {name}", f"{short} version {v}", f"{short} v{v}", f"{short}v{v}", f"{short} {v}", f"{short}-{v}")
            ]


def _add_creative_commons() -> None:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    for short, name in kinds.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            TEMPLATES[f"CC-{short}-{version}"] = [
                "Licensed under {{CC " + short + " " + version + "}}.", "Licensed under {{CC-" + short + " " + version + "}}.",
                "This work is licensed under a {{Creative Commons " + name + " " + version + "}} International License.",
            ]
        title = f"Creative Commons {name} 4.0 International Public License"
        TEMPLATES[f"CC-{short}-4.0"].append(
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this {{" + title + "}} (\"Public License\")."
        )


_add_eclipse()
_add_gnu()
_add_creative_commons()
for _license, _called in _NAMES.items():
    TEMPLATES.setdefault(_license, []).extend("Licensed under the {{" + name + "}}" for name in _called)
for _license, _texts in TEMPLATES.items():
    _endings = ("", "-only", "-or-later") if "GPL" in _license else ("",)
    _texts.extend("{{SPDX-License-Identifier: " + _license + ending + "}}" for ending in _endings)

_TELLING = re.compile(r"\{\{(.*?)\}\}")
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Words that deny a license when they stand before "licensed under" and the like.
_DENIALS = {"not", "never", "t", "longer"}
FOUND_DDL = "doc_id long, license string, coverage double, first_word long, last_word long, licenses array<string>"


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending in both."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {w: i for i, w in enumerate(template[b:b_end], b) if there[w] == 1}
        anchors = _longest_ascent([(i, place[w]) for i, w in enumerate(text[a:a_end], a) if here[w] == 1 and w in place])
        if anchors:
            found += anchors
            borders = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(x + 1, next_x, y + 1, next_y) for (x, y), (next_x, next_y) in zip(borders, borders[1:])]
    return sorted(found)


def _longest_ascent(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the pairs that ascends in the second place too."""
    ends, at, before = [], [], [-1] * len(pairs)
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(ends, value)
        before[i] = at[pile - 1] if pile else -1
        ends[pile:pile + 1], at[pile:pile + 1] = [value], [i]
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def _windows(text: list[str], template: list[str], coverage: float) -> Iterator[tuple[int, int]]:
    """Stretches of up to twice the template's length that hold enough of its words; of overlapping ones the fullest."""
    wanted, reach = Counter(template), 2 * len(template)
    hits = [i for i, w in enumerate(text) if w in wanted]
    held: Counter = Counter()
    first = full = 0
    best = None
    for last, at in enumerate(hits):
        held[text[at]] += 1
        full += held[text[at]] <= wanted[text[at]]
        while at - hits[first] >= reach:
            full -= held[text[hits[first]]] <= wanted[text[hits[first]]]
            held[text[hits[first]]] -= 1
            first += 1
        if best and hits[first] > best[2]:
            yield best[1], best[2] + 1
            best = None
        if full >= coverage * len(template) and (best is None or full > best[0]):
            best = (full, hits[first], hits[last])
    if best:
        yield best[1], best[2] + 1


def parts(template: str) -> list[list[str]]:
    """The template's words, cut before and after each telling phrase, so that every second part is one."""
    return [words(part) for part in _TELLING.split(template)]


def _around_phrases(text: list[str], starts: list[int], template: list[list[str]]) -> Iterator[list[int]]:
    """Positions of the template's words in the text, for each place that has all telling phrases, in order and near enough."""
    before, first, *rest = template
    for start in starts:
        if text[start:start + len(first)] != first:
            continue
        end = start + len(first)
        # Aligned backwards, so that the words next to the phrase are preferred.
        found = [start - 1 - x for x, _ in align(text[max(0, start - 2 * len(before)):start][::-1], before[::-1])][::-1] + list(range(start, end))
        for i in range(0, len(rest), 2):
            gap, phrase = rest[i], rest[i + 1] if i + 1 < len(rest) else []
            stop = end + 2 * len(gap)
            if phrase:
                stop = next((at for at in range(end, stop + 1) if text[at:at + len(phrase)] == phrase), None)
                if stop is None:
                    break
            found += [end + x for x, _ in align(text[end:stop], gap)] + list(range(stop, stop + len(phrase)))
            end = stop + len(phrase)
        else:
            yield found


def _denied(text: list[str], first: int) -> bool:
    """Whether the notice that starts here is denied, as in "not licensed under".  A match may leave out the verb."""
    verb = first - 1 if text[first] == "under" else first
    return verb > 0 and text[verb].endswith("ed") and text[verb - 1] in _DENIALS


def scan_text(text: list[str], templates: list[tuple[str, list[str] | list[list[str]]]], coverage: float = COVERAGE) -> list[tuple[float, int, str, int, int]]:
    """``(coverage, template length, license, first word, last word)`` of the fullest match of each stretch of text, best first.

    A template is a list of words, or of parts if it has telling phrases.
    """
    places: dict[str, list[int]] = {}
    for i, word in enumerate(text):
        places.setdefault(word, []).append(i)
    found = []
    for name, template in templates:
        template = [template] if isinstance(template[0], str) else template
        size = sum(map(len, template))
        if len(template) > 1:
            matches = _around_phrases(text, places.get(template[1][0], []), template)
        elif sum(w in places for w in template[0]) >= coverage * size:
            matches = ([start + x for x, _ in align(text[start:stop], template[0])] for start, stop in _windows(text, template[0], coverage))
        else:
            continue
        found += [(len(at), len(at) / size, size, name, at[0], at[-1]) for at in matches if at and len(at) >= coverage * size and not _denied(text, at[0])]
    taken, kept = bytearray(len(text)), []
    for _, share, size, name, first, last in sorted(found, key=lambda m: (-m[0], -m[1], m[3], m[4])):
        if taken.find(1, first, last + 1) < 0:
            taken[first:last + 1] = b"\1" * (last + 1 - first)
            kept.append((share, size, name, first, last))
    return sorted(kept, key=lambda m: (-m[0], -m[1], m[2], m[3]))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """The license that each whole text matches best, and all that it matches.

    Returns ``doc_id``, ``license``, ``coverage``, ``first_word`` and
    ``last_word`` (word positions from 0) and ``licenses``, one row for each row
    of ``docs``.  Without a match, and for null and empty texts, ``license`` is
    null and ``coverage`` 0.  Notices that say "not licensed under" don't count.  Equal coverages go to the longer template, then by
    name.  Other columns are ignored.  In ``templates``, phrases in ``{{ }}`` must
    be found word for word.
    """
    known = [(name, parts(text)) for name, texts in (TEMPLATES if templates is None else templates).items() for text in texts]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = scan_text(words(text.as_py()), known, coverage)
                share, _, name, first, last = found[0] if found else (0.0, 0, None, None, None)
                rows.append((doc_id, name, share, first, last, sorted({m[2] for m in found})))
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds], ["doc_id", "license", "coverage", "first_word", "last_word", "licenses"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, FOUND_DDL)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans all documents for license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
