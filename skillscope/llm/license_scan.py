"""License notices in documents: which license, how much of its text, and where.

Winnowed three-word fingerprints of the license texts form an inverted index.
Documents that hold one of them are candidates; a banded alignment of words then
tells how much of the license text is there and from where to where.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"\w+")
GRAM = 3
WINNOW = 3
LEAST_COVERAGE = 0.8

BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer."""
BSD_BINARIES = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Public license notices, as their stewards word them, and the plain reservation of rights.
# A blank line ends the opening, which is enough to recognize the license.
LICENSES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "All rights reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD": f"""{BSD_OPENING}

{BSD_BINARIES} {BSD_DISCLAIMER}""",
    "BSD-3-Clause": f"""{BSD_OPENING}

{BSD_BINARIES} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. {BSD_DISCLAIMER}""",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed
under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.""",
    "GPL header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation,

either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU General Public License for more details. You should have received a copy of the GNU General Public License along
with this program. If not, see <https://www.gnu.org/licenses/>.""",
}


def winnowed(codes: np.ndarray) -> dict[int, int]:
    """Position of the smallest code in every window of WINNOW codes, by code."""
    mixed = codes * np.int64(0x9E3779B97F4A7C1) % 1_000_003
    picked = {int(np.argmin(mixed[i:i + WINNOW])) + i for i in range(max(1, len(codes) - WINNOW + 1))}
    return {int(codes[i]): i for i in sorted(picked)}


def align(template: list[int], words: np.ndarray, band: int) -> tuple[int, int, int]:
    """Best local alignment with words that start ``band`` before the template's place: (matched, first, end).

    A match scores 1, a changed, missing or added word -1. Cells are (score, matched, first word, end).
    """
    none = (0, 0, 0, 0)
    best, row = none, [none] * (2 * band + 2)
    for i, want in enumerate(template):
        new = []
        for b in range(2 * band + 1):
            at = i + b
            cell = none
            if at < len(words):
                score, matched, first, _ = row[b]
                if words[at] == want:
                    cell = (score + 1, matched + 1, first if matched else at, at + 1)
                elif score > 1:
                    cell = (score - 1, *row[b][1:])
            for other in (row[b + 1], new[-1] if new else none):
                if other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, *other[1:])
            new.append(cell)
            best = max(best, cell, key=lambda c: c[0])
        row = [*new, none]
    return best[1:]


class LicenseIndex:
    def __init__(self, licenses: dict[str, str]):
        texts = {name: WORD.findall(text.lower()) for name, text in licenses.items()}
        self.word_ids = {w: i for i, w in enumerate(sorted({w for words in texts.values() for w in words}), 1)}
        self.base = len(self.word_ids) + 1
        self.templates = {name: [self.word_ids[w] for w in words] for name, words in texts.items() if len(words) >= GRAM}
        self.index: dict[int, list[tuple[str, int, int]]] = {}  # (license, words of it to look for, place in it)
        for name, ids in self.templates.items():
            opening = len(WORD.findall(licenses[name].split("\n\n")[0]))
            for size in {len(ids), opening if opening >= GRAM else len(ids)}:
                for code, at in winnowed(self.codes(np.array(ids[:size]))).items():
                    self.index.setdefault(code, []).append((name, size, at))
        self.known = np.array(sorted(self.index), np.int64)

    def codes(self, ids: np.ndarray) -> np.ndarray:
        ids = ids.astype(np.int64)
        return (ids[:-2] * self.base + ids[1:-1]) * self.base + ids[2:]

    def place(self, template: list[int], ids: np.ndarray, origin: int, least: float) -> tuple[int, int, int]:
        """(matched, first, end) of the template near word ``origin``; zeros if too few of its words are there."""
        band = max(2, len(template) // 8)
        start = origin - band
        window = np.concatenate([np.full(max(0, -start), -1), ids[max(0, start):max(0, origin + len(template) + band)]])
        if np.isin(window, template).sum() < least * len(template):
            return 0, 0, 0
        matched, first, end = align(template, window, band)
        return matched, start + first, start + end

    def scan(self, text: str | None, least: float) -> Iterator[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of every notice; of overlapping ones, that with most matched words."""
        low = (text or "").lower()
        words = WORD.findall(low)
        if len(words) < GRAM:
            return
        get = self.word_ids.get
        ids = np.array([get(w, 0) for w in words], np.int64)
        codes = self.codes(ids)
        hits = np.flatnonzero(np.isin(codes, self.known))
        found, done = [], {}
        for hit in hits.tolist():
            for name, size, at in self.index[int(codes[hit])]:
                if hit < done.get((name, size), 0):
                    continue
                template = self.templates[name]
                matched, first, end = self.place(template[:size], ids, hit - at, least)
                if matched < least * size:
                    continue
                done[name, size] = end
                if size < len(template):
                    matched, first, end = max((matched, first, end), self.place(template, ids, hit - at, 0))
                found.append((matched, name, matched / len(template), first, end))
        if not found:
            return
        spans = [m.span() for m in WORD.finditer(low)]
        taken: list[tuple[int, int]] = []
        for _, name, coverage, first, end in sorted(found, key=lambda f: (-f[0], f[3], f[1])):
            if all(end <= a or first >= b for a, b in taken):
                taken.append((first, end))
                yield name, coverage, spans[first][0], spans[end - 1][1]


def find_licenses(docs: DataFrame, licenses: dict[str, str] = LICENSES, least: float = LEAST_COVERAGE) -> DataFrame:
    """One row per notice in docs (doc_id, text): (doc_id, license, coverage, start, end).

    ``coverage`` is the share of the whole license text's words found in order. A notice
    counts if at least ``least`` of the words of the whole text or of its opening (up to the
    first blank line) are there. start and end are character positions. Null texts and other columns are
    ignored; repeated rows each give their own notices.
    """
    def scan(batches):
        index = LicenseIndex(licenses)
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for notice in index.scan(text, least)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long")
