"""Licence notices in documents, found by patience alignment with licence texts.

Words that occur once in both the document and the licence text anchor the alignment.  The
longest run of anchors in the same order is kept, and the gaps between them are aligned the
same way.  The share of the licence text that aligns is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm import words
from fieldscan.llm.tables import read_documents

# Titles, grants and recommended file headers of licences.
LICENSES = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so"""
    ],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0 1. Definitions",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "BSD": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
}
# Names that notices call each licence by.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
}
# Creative Commons licences by their short names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for short, full in CREATIVE_COMMONS.items():
    for version, reach in {"4.0": "International", "3.0": "Unported"}.items():
        NAMES[f"CC-{short}-{version}"] = [f"Creative Commons {full} {version} {reach} License", f"CC {short} {version}"]
        LICENSES[f"CC-{short}-{version}"] = [f"https://creativecommons.org/licenses/{short.lower()}/{version}"]
# Articles are left out, as the alignment passes over them.
for licence, called in NAMES.items():
    LICENSES[licence] += [f"{verb} under {name}" for name in called for verb in ("Licensed", "Released")]
    LICENSES[licence].append(f"SPDX-License-Identifier: {licence}")
# The file header that the GNU licences recommend.
for licence, kind, version in [
    ("GPL-3.0", "General", "3"),
    ("GPL-2.0", "General", "2"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("AGPL-3.0", "Affero General", "3"),
]:
    LICENSES[licence].append(
        f"""you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the
        Free Software Foundation, either version {version} of the License, or (at your option) any later version"""
    )
# Licence words farther apart than this belong to different passages.
NEAR_WORDS = 8
MATCHES = "array<struct<license:string,coverage:double,first:int,last:int>>"


def increasing(places: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of (text, template) pairs, sorted by text, whose template places increase."""
    ends: list[int] = []
    tops: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(places):
        pile = bisect_left(ends, b)
        ends[pile : pile + 1] = [b]
        tops[pile : pile + 1] = [i]
        back.append(tops[pile - 1] if pile else -1)
    chain, i = [], tops[-1] if tops else -1
    while i >= 0:
        chain.append(places[i])
        i = back[i]
    return chain[::-1]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of equal words in the same order: equal ends first, then anchors and the gaps between them."""
    matched, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        once, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: j for j, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if once[w] == 1 and w in place])
        if anchors:
            matched += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:], strict=False) if p + 1 < r and q + 1 < s]
    return sorted(matched)


def notices(text: Sequence[int], template: Sequence[int], least: float) -> list[tuple[int, int]]:
    """Ranges of ``text`` that may each hold the template once, in order.

    Each word votes for the places where a template with that word would begin.  Words left
    out or put in shift the votes by a few places, so those of near places are added up.
    """
    slack = len(template) - int(least) + 1
    places: dict[int, list[int]] = {}
    for j, word in enumerate(template):
        places.setdefault(word, []).append(j)
    votes = np.bincount([i - j + len(template) for i, word in enumerate(text) for j in places.get(word, ())], minlength=len(text) + len(template) + 1)
    near = np.convolve(votes, np.ones(2 * slack + 1, int), "same")
    found, begin = [], 0
    while len(high := np.flatnonzero(near[begin:] >= least)):
        first = begin + int(high[0])
        # The place with the most votes of its own is where the notice begins.
        best = first + int(np.argmax(votes[first : first + 2 * slack + 1]))
        start = best - len(template)
        found.append((max(start - slack, 0), min(start + len(template) + slack, len(text))))
        begin = best + max(len(template) - slack, 1)
    return found


def best_explained(matches: list[tuple[int, dict]]) -> list[dict]:
    """Matches without those that another licence explains better.

    Each match comes with its number of aligned words.  Words left over, in the passage or in
    the licence text, count against it; a match that leaves none over stays beside those of other
    licences.  Of a licence's own texts, a passage gives the one that explains most of it.
    """
    kept: list[dict] = []
    rated = []
    for aligned, match in matches:
        left_over = match["last"] - match["first"] - aligned + round(aligned / match["coverage"]) - aligned
        rated.append((left_over - aligned, left_over, match["license"], match["first"], match))
    for _, left_over, _, _, match in sorted(rated, key=lambda x: x[:4]):
        beside = [k for k in kept if match["first"] < k["last"] and k["first"] < match["last"]]
        if not beside or not left_over and all(k["license"] != match["license"] for k in beside):
            kept.append(match)
    return kept


def find_licenses(docs: DataFrame, licenses: dict[str, list[str]] = LICENSES, min_coverage: float = 0.85) -> DataFrame:
    """Find licence texts in whole documents: all columns but ``text``, with ``licenses``.

    ``licenses`` gives the texts and notices that each licence is known by.  Each match has the
    licence's name, the share of the text's words found in order in one passage,
    and the passage's word positions (end exclusive).  Of similar licences, a passage gives the
    one that leaves the fewest words unexplained.  Words are runs of letters, digits and
    non-ASCII characters, A-Z lowered.  Each passage gives a licence once; passages in text
    order, then names in order.  Null and empty texts have no match.  No row is shuffled.
    """
    names = [name for name, texts in licenses.items() for _ in texts]
    found = words.find_words(pa.array([text for texts in licenses.values() for text in texts], pa.string()), words.ALPHANUMERIC)
    templates = [(name, found.hashes[a:b]) for name, a, b in zip(names, found.bounds[:-1], found.bounds[1:], strict=True) if b > a]
    vocabulary = np.unique(found.hashes)
    keep = [c for c in docs.columns if c not in ("text", "licenses")]

    def passages(hashes: np.ndarray, template: np.ndarray) -> Iterator[tuple[int, int, int]]:
        least, wanted = min_coverage * len(template), template.tolist()
        at = np.flatnonzero(np.isin(hashes, template))
        for piece in np.split(at, np.flatnonzero(np.diff(at) > NEAR_WORDS) + 1):
            if len(piece) < least:
                continue
            # Single notices first, so that a repeated one is not aligned with parts of both; then what is left as a whole.
            own, done, rest = hashes[piece].tolist(), 0, []
            for start, end in [*notices(own, wanted, least), (len(own), len(own))]:
                pairs = [(a + max(start, done), b) for a, b in align(own[max(start, done) : end], wanted)]
                if len(pairs) >= least:
                    rest.append((done, pairs[0][0]))
                    done = pairs[-1][0] + 1
                    yield len(pairs), int(piece[pairs[0][0]]), int(piece[done - 1]) + 1
            for start, end in [*rest, (done, len(own))]:
                while end - start >= least and len(pairs := align(own[start:end], wanted)) >= least:
                    yield len(pairs), int(piece[start + pairs[0][0]]), int(piece[start + pairs[-1][0]]) + 1
                    start += pairs[-1][0] + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            found = words.find_words(part.column("text"), words.ALPHANUMERIC)
            place = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
            at = np.flatnonzero(vocabulary[place] == found.hashes) if len(vocabulary) else place[:0]
            present = np.zeros((len(part), len(vocabulary)), bool)
            present[np.searchsorted(found.bounds, at, "right") - 1, place[at]] = True
            matches: list[list[tuple[int, dict]]] = [[] for _ in range(len(part))]
            for name, template in templates:
                # A document that lacks too many of the licence's words cannot reach the coverage.
                enough = present[:, np.searchsorted(vocabulary, template)].mean(1) >= min_coverage
                for doc in np.flatnonzero(enough):
                    own = found.hashes[found.bounds[doc] : found.bounds[doc + 1]]
                    matches[doc] += [
                        (n, {"license": name, "coverage": n / len(template), "first": first, "last": last}) for n, first, last in passages(own, template)
                    ]
            chosen = [sorted(best_explained(own), key=lambda m: (m["first"], m["license"])) for own in matches]
            kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first", pa.int32()), ("last", pa.int32())]))
            yield pa.record_batch([*(part.column(c) for c in keep), pa.array(chosen, kind)], [*keep, "licenses"])

    rest = "".join(f"`{name}` {kind}, " for name, kind in docs.select(*keep).dtypes)
    return docs.select(*keep, "text").mapInArrow(scan, f"{rest}licenses {MATCHES}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, the best covered first in ``license``."""
    found = find_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    best = F.expr("array_max(transform(licenses, m -> struct(m.coverage, m.license)))")
    return found.select("doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"), "licenses")
