"""Finds licence notices in documents by how well known wordings compress them.

The surroundings of telling words are candidate blocks, with line breaks and comment marks as
spaces, so a notice may be wrapped over lines. Where the words that identify a known notice lie close
together, the text there is compressed with that notice as a dictionary. The notice that spares
most and leaves least wins its place if only few of its words differ.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """A wording of a licence; ``telling`` are the words that no variant may lack or change."""

    license: str
    text: str
    telling: str


@dataclass(frozen=True)
class Found:
    """A notice in a text, with telling words from ``start`` to ``end`` and all from ``first`` to ``last``.

    ``gain`` is how many bytes of that text it spares as a dictionary, less those that it leaves.
    """

    start: int
    end: int
    license: str
    telling: frozenset[str]
    notice: int
    differing: int
    first: int
    last: int
    gain: int


NOTICES = [
    Notice("MIT", "Released under the MIT License.", "mit"),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "granted free charge"),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    Notice("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "gnu general 2"),
    Notice("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu general 3"),
    Notice("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.", "gnu lesser general 3"),
    Notice("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", "gnu affero general 3"),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2.0"),
    Notice("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution source binary permitted"),
    Notice("CC-BY-4.0", "Licensed under CC BY 4.0.", "cc by 4.0"),
    Notice("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "cc by-sa 4.0"),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "cc by-nc 4.0"),
    Notice("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0.", "cc by-nd 4.0"),
    Notice("CC0-1.0", "To the extent possible under law, the author has waived all copyright under CC0 1.0.", "cc0 1.0"),
    Notice("Unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered public domain"),
    Notice("all-rights-reserved", "All rights reserved.", "all rights reserved"),
    Notice("Apache-1.1", "The Apache Software License, Version 1.1", "apache 1.1"),
    Notice("MPL-1.1", "Mozilla Public License Version 1.1", "mozilla 1.1"),
    Notice("MPL-2.0", "Mozilla Public License Version 2.0", "mozilla 2.0"),
    Notice("EPL-1.0", "Eclipse Public License v1.0", "eclipse 1.0"),
    Notice("EPL-2.0", "Eclipse Public License v2.0", "eclipse 2.0"),
    Notice("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.", "boost 1.0"),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "permission distribute fee granted"),
    Notice("CC0-1.0", "Creative Commons Zero 1.0 Universal", "creative commons zero 1.0"),
]


def gnu_notices() -> Iterator[Notice]:
    """Headers of the GNU licences in each version, and mentions without one."""
    for short, name, versions in (
        ("GPL", "General", "1.0 2.0 3.0"), ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1 3.0"), ("AGPL", "Affero General", "3.0"),
    ):
        yield Notice(short, f"licensed under the GNU {name} Public License", f"under gnu {name}")
        for version in versions.split():
            number = version.removesuffix(".0")
            for text, telling in (
                (f"GNU {name} Public License version {number}", f"gnu {name} {number}"),
                (f"under the terms of the GNU {name} Public License as published by the Free Software Foundation; either version {number} of the License", f"gnu {name} {number}"),
                (f"licensed under the {short} version {number}", f"{short} {number}"),
                (f"licensed under the {short}v{number}", f"{short}v{number}"),
            ):
                yield Notice(f"{short}-{version}", text, telling)


def creative_commons_notices() -> Iterator[Notice]:
    """Short and long names of the Creative Commons licences in each version, and without one."""
    alike, works = ("ShareAlike", "Share Alike"), ("NoDerivatives", "NoDerivs", "No Derivative Works")
    trade = ("NonCommercial", "Non-Commercial")
    names = {
        "BY": ["Attribution"],
        "BY-SA": [f"Attribution-{a}" for a in alike],
        "BY-NC": [f"Attribution-{t}" for t in trade],
        "BY-ND": [f"Attribution-{w}" for w in works],
        "BY-NC-SA": [f"Attribution-{t}-{a}" for t in trade for a in alike],
        "BY-NC-ND": [f"Attribution-{t}-{w}" for t in trade for w in works],
    }
    for short, long in names.items():
        for version in ("", " 1.0", " 2.0", " 2.5", " 3.0", " 4.0"):
            license_ = f"CC-{short}{version}".replace(" ", "-")
            for text in (f"CC {short}{version}", license_, *(f"Creative Commons {name}{version}" for name in long)):
                if text != "CC BY":  # also said of copies of a letter
                    yield Notice(license_, text, text)


#: Whole licences: their texts without title and copyright line, and the words that tell them apart.
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS."""
NOTICES += [
    Notice("MIT", _MIT, "granted free charge sublicense noninfringement"),
    Notice("ISC", _ISC, "permission distribute fee granted disclaims"),
    Notice("BSD-2-Clause", f"{_BSD_2} {_BSD_END}", "redistribution source binary permitted reproduce disclaimed"),
    Notice("BSD-3-Clause", f"{_BSD_2} {_BSD_3} {_BSD_END}", "redistribution source binary permitted reproduce disclaimed endorse promote"),
]
NOTICES += [*gnu_notices(), *creative_commons_notices()]
CUE = r"(?i)licen[cs]e|copyright|rights\W+reserved|public\W+domain|permission\W+(?:is|to)\b|redistribution|creative\W+commons|(?-i:GPL|CC[ -]BY|CC0)"
#: Characters kept on both sides of a cue; a longer notice has further cues that carry its block on.
CONTEXT = 800
#: What opens or closes a line of a comment.
_MARKS = re.compile(r"(?im)^[ \t]*(?:(?:dnl|rem)\b|[#/*;%!|>\"'<-]+)|[*#/|]+[ \t\r]*$")
_NAME = r"[(\t ]*[a-z0-9][a-z0-9.:+-]*[)\t ]*"
_TAG = re.compile(rf"(?i)SPDX-License-Identifier:({_NAME}(?:\b(?-i:AND|OR|WITH)\b{_NAME})*)")
_WORD = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)?")


def word_of(text: str) -> str:
    """The word in lower case, a version without a leading v and a final .0."""
    version = _VERSION.fullmatch(text.lower())
    return version[1] if version else text.lower()


def words_of(text: str) -> list[str]:
    return [word_of(word) for word in _WORD.findall(text)]


def candidate_blocks(text: str) -> Iterator[tuple[int, str]]:
    """The surroundings of the cues in a text and where they begin; those that meet are one."""
    start = end = 0
    for cue in re.finditer(CUE, text):
        if cue.start() - CONTEXT > end:
            if end:
                yield start, text[start:end]
            start = max(0, cue.start() - CONTEXT)
        tag = _TAG.match(text, max(0, cue.start() - len("SPDX-")))  # names as many licences as it likes
        end = max(end, (tag or cue).end() + CONTEXT)
    if end:
        yield start, text[start:end]


def close_together(words: list[str], telling: frozenset[str], most: int) -> Iterator[tuple[int, int]]:
    """First and last position of each shortest run of up to ``most`` words with all telling ones."""
    last, before = {}, -1
    for at, word in enumerate(words):
        if word in telling:
            last[word] = at
            start = min(last.values())
            if len(last) == len(telling) and start > before:
                before = start
                if at - start < most:
                    yield start, at


def differing_words(notice: list[str], words: list[str], telling: frozenset[str]) -> int:
    """How many words differ, text around the notice aside; all of them if a telling one does."""
    changes = difflib.SequenceMatcher(None, notice, words, autojunk=False).get_opcodes()
    if not telling <= {word for c in changes if c[0] == "equal" for word in notice[c[1] : c[2]]}:
        return len(notice)
    inner = [c for c in changes if c[0] != "equal" and (c[1] not in (0, len(notice)) or c[0] != "insert")]
    return sum(max(c[2] - c[1], min(c[4] - c[3], len(notice))) for c in inner)


class NoticeFinder:
    """Finds notices in texts; keeps the answers for up to ``memo`` distinct wordings."""

    def __init__(self, notices: list[Notice], memo: int = 100_000):
        import zstandard

        self.zstd, self.notices, self.memo, self.known = zstandard, notices, memo, {}
        # Notices are short, so matches of three bytes count, and frames carry nothing but data.
        self.options = zstandard.ZstdCompressionParameters.from_level(19, min_match=3, write_content_size=0, write_dict_id=0)
        self.plain = zstandard.ZstdCompressor(compression_params=self.options)
        self.words = [words_of(n.text) for n in notices]
        self.telling = [frozenset(words_of(n.telling)) for n in notices]

    def find(self, text: str) -> Iterator[tuple[int, str, float, int]]:
        """Line, license, share of bytes saved and number of differing words of each notice in a text."""
        line = counted = 0
        for start, block in candidate_blocks(text):
            for at, *found in sorted(self._find(block)):
                line, counted = line + text.count("\n", counted, start + at), start + at
                yield line, *found

    def _find(self, block: str) -> Iterator[tuple[int, str, float, int]]:
        blank = lambda match: " " * len(match[0])
        for tag in _TAG.finditer(block):
            for name in re.findall(r"(?i)[a-z0-9][a-z0-9.:+-]*", re.sub(r"\bWITH\b[(\t ]*[^)\t ]+|\b(?:AND|OR)\b(?=[(\t ])", " ", tag[1])):
                name = name.rstrip("-")
                yield tag.start(), name, self.saved(f"SPDX-License-Identifier: {name}", tag[0].strip()), 0
        block = _MARKS.sub(blank, _TAG.sub(blank, block))
        places = [(match.start(), match.end()) for match in _WORD.finditer(block)]
        words = [word_of(block[start:end]) for start, end in places]
        present, found = set(words), []
        for number, (notice, telling) in enumerate(zip(self.words, self.telling)):
            if telling <= present:
                for start, end in close_together(words, telling, len(notice) * 3 // 2):
                    differing, first, last = self.compare(number, words, start, end)
                    spared, alone = self.spared(self.notices[number].text, self.wording(block, places, first, last))
                    found.append(Found(start, end, self.notices[number].license, telling, number, differing, first, last, 2 * spared - alone))
        found = [f for f in found if 2 * f.differing <= len(self.words[f.notice])]
        versioned = {re.sub(r"-[\d.]+$", "", f.license) for f in found if re.search(r"-[\d.]+$", f.license)}
        over: dict[int, set[frozenset[str]]] = {}
        for f in found:
            for at in range(f.start, f.end + 1):
                over.setdefault(at, set()).add(f.telling)
        taken = set()
        for f in sorted(found, key=lambda f: (-f.gain, f.differing, f.start)):
            own = {(f.license, at) for at in range(f.start, f.end + 1)}
            if f.license in versioned or own & taken or any(f.telling < other for at in range(f.start, f.end + 1) for other in over[at]):
                continue
            taken |= own
            wording = self.wording(block, places, f.first, f.last)
            yield places[f.start][0], f.license, self.saved(self.notices[f.notice].text, wording), f.differing

    @staticmethod
    def wording(block: str, places: list[tuple[int, int]], first: int, last: int) -> str:
        """The block's text from one word to another, with single spaces."""
        return " ".join(block[places[first][0] : places[last][1] + 1].split())

    def compare(self, number: int, words: list[str], start: int, end: int) -> tuple[int, int, int]:
        """Fewest differing words of a notice around its telling ones, and the positions compared."""
        notice, telling = self.words[number], self.telling[number]
        at = [i for i, word in enumerate(notice) if word in telling]
        best = (len(notice), start, end)
        for more in (0, len(notice) // 2):  # without and with room for words put in
            first, last = max(0, start - at[0] - more), min(len(words), end + len(notice) - at[-1] + more)
            key = (number, *words[first:last])
            best = min(best, (self.kept(key, lambda: differing_words(notice, words[first:last], telling)), first, last - 1), key=lambda b: b[0])
            if not best[0]:
                break
        return best

    def spared(self, known: str, wording: str) -> tuple[int, int]:
        """Bytes that a known text spares as a dictionary, of how many that the wording takes without."""

        def sizes() -> tuple[int, int]:
            primer = self.zstd.ZstdCompressionDict(known.encode(), dict_type=self.zstd.DICT_TYPE_RAWCONTENT)
            data = wording.encode("utf-8", "replace")
            alone = len(self.plain.compress(data))
            return alone - len(self.zstd.ZstdCompressor(compression_params=self.options, dict_data=primer).compress(data)), alone

        return self.kept((known, wording), sizes)

    def saved(self, known: str, wording: str) -> float:
        """Share of compressed bytes that a known text spares as a dictionary."""
        spared, alone = self.spared(known, wording)
        return spared / alone

    def kept(self, key: tuple, answer: Callable[[], tuple]) -> tuple:
        if key not in self.known:
            if len(self.known) >= self.memo:
                self.known = {}
            self.known[key] = answer()
        return self.known[key]


def find_notices(docs: DataFrame, notices: list[Notice] | None = None) -> DataFrame:
    """doc_id, line (from 0), license, saved and differing_words of every notice in a document.

    Needs doc_id and text; others are ignored. Null and empty texts have no notices; repeated
    rows give repeated notices. ``line`` is that of the first telling word. ``saved`` is the
    share of compressed bytes that the known wording spares. SPDX tags give each licence they
    name, known or not. A mention without a version is left out beside one with it.
    """
    known = notices if notices is not None else NOTICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(known)
        for batch in batches:
            rows = [(doc_id.as_py(), *found) for doc_id, text in zip(*batch.columns) for found in finder.find(text.as_py())]
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.int32()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "line", "license", "saved", "differing_words"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(CUE))
    return texts.mapInArrow(run, "doc_id long, line int, license string, saved double, differing_words int")
