"""License notices in documents, found by conditional compression."""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+(?:[.-]+\w+)*")

#: Both BSD licenses begin with these terms; only the one of three clauses goes on to protect names.
BSD_TERMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met")
BSD_NAMES = ("used to endorse or promote products derived from this software without specific prior written permission")
BSD_WORDS = 200  # the clause on names begins at most so many words after the terms


def _gnu(name: str, version: str) -> tuple[list[str], list[str]]:
    """Notices of a GNU license for one version only, and for it or any later one."""
    terms = "you can redistribute it and/or modify it under the terms of the GNU"
    published = "as published by the Free Software Foundation"
    return ([f"This work is licensed under the GNU {name}, version {version}.",
             f"{terms} {name} {published}, version {version}",
             f"{terms} {name} version {version} {published}"],
            [f"{terms} {name} {published}, either version {version} of the License, or (at your option) any later version",
             f"{terms} {name} {published}, either version {version}, or (at your option) any later version"])


#: Usual wording of license notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License.",
                   "Apache License 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["MIT License", "Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", BSD_TERMS],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", BSD_NAMES],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
}
for _id, _name, _version in [
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3")]:
    NOTICES[f"{_id}-only"], NOTICES[f"{_id}-or-later"] = _gnu(_name, _version)
for _id, _texts in NOTICES.items():
    _texts.append(f"SPDX-License-Identifier: {_id}")
#: Words of which every notice has one; only the text around them is searched.
CANDIDATE = r"(?i)licen[sc]e|permi(ssion|tted)|public\W+domain"
DIFFERENCES = 0.1  # share of a notice's words that may be missing
ADDED = 0.1        # what an added word counts against a missing one
LEVEL = 6
FEWEST_WORDS = 12   # on either side of a licensing word; fewer hardly compress
BLANKS = " " * 64    # before each block, since zstandard stores a short one as it is if nothing in it shrinks
LONGEST_WORD = 40  # characters of a word that are compressed


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """List the license notices in documents.

    The words around every word of licensing, far enough to hold the longest notice on
    either side, form a block, however the text is broken into lines. Blocks are short,
    cut to the length of a notice, so that it shows: each is compressed alone and with each notice
    as a raw dictionary, and only notices that make it smaller are looked for.

    A notice is confirmed if the block holds its words in order. A few may be missing and
    others added, but names and versions (words with a digit or a capital after the first)
    must all be there with nothing put in before them, and no number may be added. Where
    confirmed notices overlap, the one that saves most is reported. BSD terms are of the
    license of three clauses if the clause on names follows, else of that of two.

    Returns ``doc_id``, ``license``, ``line`` (from 0, where the notice begins),
    ``saved_bytes`` and ``missing`` (words), one row per notice found. Null and blank
    texts have none; null ids are reported as null and repeated rows each.
    """
    wording = [(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    docs = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .where(F.col("text").rlike(CANDIDATE)))
    return docs.mapInArrow(lambda batches: _notices(batches, wording),
                           "doc_id long, license string, line int, saved_bytes int, missing array<string>")


class Notice:
    """The words of a notice, and which of them are names or versions."""

    def __init__(self, license: str, text: str):
        self.license, self.text = license, text
        self.words = WORD.findall(text)
        self.low = [w.lower() for w in self.words]
        self.telling = [k > 0 and bool(re.search(r"\d|[A-Z]", w)) for k, w in enumerate(self.words)]
        self.primed = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(
            " ".join(self.low).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def find(self, words: list[str], low: int, high: int) -> Iterator[tuple[int, int, list[str]]]:
        """Separate places of the notice in ``words[low:high]``: start, end and missing words."""
        known, n = set(words[low:high]), len(self.low)
        lost = [k for k, w in enumerate(self.low) if w not in known]
        if len(lost) > DIFFERENCES * n or any(self.telling[k] for k in lost):
            return
        exact = next((k for k in range(low, high - n + 1) if words[k] == self.low[0] and words[k:k + n] == self.low), None)
        place = self._nearest(words, low, high) if exact is None else (exact, exact + n, [])
        if place:
            yield from self.find(words, low, place[0])
            yield place
            yield from self.find(words, place[1], high)

    def _nearest(self, words: list[str], low: int, high: int) -> tuple[int, int, list[str]] | None:
        """The place with the fewest missing and added words, if few enough."""
        n, best = len(self.low), None
        few = DIFFERENCES * n
        # By the number of notice words dealt with: cost, start and missing words of the best way there.
        ways: list[tuple[float, int, tuple[int, ...]] | None] = [None] * (n + 1)
        for at in range(low, high):
            before, ways = ways, [None] * (n + 1)
            before[0] = (0.0, at, ())
            addable = not any(c.isdigit() for c in words[at])
            for k in range(n):
                way = before[k]
                if way is None:
                    continue
                cost, start, missing = way
                if not self.telling[k] and len(missing) + 1 <= few:
                    skip = (cost + 1, start, (*missing, k))
                    before[k + 1] = min(skip, before[k + 1] or skip)
                if k and addable and not self.telling[k]:
                    ways[k] = min((cost + ADDED, start, missing), ways[k] or (cost + ADDED, start, missing))
                if words[at] == self.low[k]:
                    ways[k + 1] = way
                    rest = range(k + 1, n)
                    if len(missing) + len(rest) <= few and at + 1 - start <= 2 * n and not any(self.telling[k + 1:]):
                        end = (cost + len(rest), start, at + 1, (*missing, *rest))
                        best = min(end, best or end)
        return best and (best[1], best[2], [self.words[k] for k in best[3]])


def _notices(batches: Iterator[pa.RecordBatch], wording: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    notices, plain = [Notice(*w) for w in wording], zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        rows = [(key, *found) for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for found in _text_notices(text, notices, plain)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string())])],
            names=["doc_id", "license", "line", "saved_bytes", "missing"])


def _text_notices(text: str, notices: list[Notice],
                  plain: zstandard.ZstdCompressor) -> Iterator[tuple[str, int, int, list[str]]]:
    """License, line, saved bytes and missing words of each notice in a text, in order."""
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    found = []
    for low, high, hits in _blocks(text, spans, 2 * max(len(n.low) for n in notices)):
        sizes: dict[int, tuple[bytes, int]] = {}  # by length of the notice, the words that can hold it and their compressed size
        for k, notice in enumerate(notices):
            n = max(2 * len(notice.low), FEWEST_WORDS)
            if n not in sizes:
                data = (BLANKS + " ".join(word[:LONGEST_WORD] for word in words[max(low, hits[0] - n):min(high, hits[-1] + n + 1)])).encode()
                sizes[n] = data, len(plain.compress(data))
            data, alone = sizes[n]
            saved = alone - len(notice.primed.compress(data))
            if saved > 0:
                # Others may be cut off by the block's edge; the block around their own words has them whole.
                found += [(-saved, len(missing), start, end, k, missing) for start, end, missing in notice.find(words, low, high)
                          if any(start <= hit < end for hit in hits)]
    taken, best = bytearray(len(words)), []
    for negative, _, start, end, k, missing in sorted(found):
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            best.append((start, notices[k], -negative, missing))
    best.sort(key=lambda place: place[0])
    line = at = 0
    for (start, notice, saved, missing), after in zip(best, [*best[1:], None]):
        license = notice.license
        if notice.text == BSD_NAMES:
            continue  # counts with the terms before it; other licenses have such a clause too
        if notice.text == BSD_TERMS and after and after[1].text == BSD_NAMES and after[0] - start <= BSD_WORDS:
            license, saved, missing = after[1].license, saved + after[2], missing + after[3]
        line, at = line + text.count("\n", at, spans[start][0]), spans[start][0]
        yield license, line, saved, missing


def _blocks(text: str, spans: list[tuple[int, int]], reach: int) -> Iterator[tuple[int, int, list[int]]]:
    """Bounded, overlapping runs of words around the words of licensing: first, end, and these words."""
    ends = [b for _, b in spans]
    hits = sorted({bisect.bisect_right(ends, m.start()) for m in re.finditer(CANDIDATE, text)})
    at = 0
    while at < len(hits):
        own = hits[at:bisect.bisect_right(hits, hits[at] + reach // 2)]
        yield max(0, own[0] - reach), min(len(spans), own[-1] + reach + 1), own
        at += len(own)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents of the corpus."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
