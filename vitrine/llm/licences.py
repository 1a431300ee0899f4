"""Licence notices in documents, by Dice similarity with templates over word pairs.

Each line, sentence, paragraph and whole text is compared with the licence templates after
both are reduced to lower-case words.  So is every run of as many words as a template has, for
notices within other words; a run that overlaps a better match of another licence is none.  With ``a`` and ``b`` word pairs and at least ``least``
similarity, sizes must satisfy ``least / (2 - least) <= a / b <= (2 - least) / least``, which
leaves few templates, and at least ``least * (a + b) / 2`` words must be ones that licences
use, which leaves few lines.  Sentences and runs are only looked at in texts that have enough
word pairs of some template.  None of these bounds loses a match.

Notices of related licences differ in a word or two, which similarity can't see.  So a match must
also have its template's version numbers, and of the words that set it apart from each related
template the share that ``least`` asks for, with as few of the words that only the other one has.


Defined results for odd input: null, empty and blank texts hold no notices; repeated rows are
judged alike; very long texts are read whole; ties between templates go to the first name in alphabetical order; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.text import texts

MIN_SIMILARITY = 0.8
WORDS = re.compile(r"[^\W_]+(?:\.\d+)*")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n\s*\n")

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Names, titles and versions of the GNU licences.
_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
#: Abbreviations and titles of the Creative Commons licences.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Public licence notices by SPDX name: short statements and the customary longer notices.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", _PERMISSION),
    ("MIT", _AS_IS),
    ("MIT", f"{_PERMISSION} {_AS_IS}"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies."""),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""),
    *((name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in _GNU),
    *((name, f"""This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {title} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.""") for name, title, version in _GNU),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_NAMES}"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License.")
      for short, title in _CREATIVE_COMMONS),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
#: Templates of two licences that are at least so similar are told apart by the words only one of them has.
RELATED = 0.5


def words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def dice(left: list[str], right: list[str]) -> float:
    """Twice the shared word pairs over all word pairs of both texts."""
    a, b = (Counter(zip(own, own[1:])) for own in (left, right))
    return 2 * (a & b).total() / max(1, a.total() + b.total())


def apart(own: set[str], other: set[str], passage: set[str], least: float) -> bool:
    """Whether a passage has the words of one template that another lacks, and not the reverse."""
    mine, others = own - other, other - own
    return len(mine & passage) >= least * len(mine) and len(others & passage) <= (1 - least) * len(others) + 1e-9


class LicenceTemplates:
    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.templates = sorted((name, words(text)) for name, text in templates)
        self.vocabulary = {w for _, own in self.templates for w in own}
        sets = [set(own) for _, own in self.templates]
        self.numbers = [{w for w in own if w[0].isdigit() and len(w) < 4} for own in sets]
        self.relatives = [
            [(sets[k], sets[j]) for j, (other, text) in enumerate(self.templates)
             if other != name and dice(own, text) >= RELATED] for k, (name, own) in enumerate(self.templates)]
        self.shortest = min(len(own) for _, own in self.templates)
        self.longest = max(len(own) for _, own in self.templates)
        self.word_ids = {w: i for i, w in enumerate(sorted(self.vocabulary))}
        #: Which templates have a pair of words, by the ids of both; the last id is any other word.
        self.has_pair = np.zeros((len(self.word_ids) + 1,) * 2 + (len(self.templates),), bool)
        for k, (_, own) in enumerate(self.templates):
            for left, right in zip(own, own[1:]):
                self.has_pair[self.word_ids[left], self.word_ids[right], k] = True
        self.any_pair = self.has_pair.any(axis=2)
        self.sizes = np.array([len(own) - 1 for _, own in self.templates])

    def names(self, k: int, passage: list[str]) -> bool:
        """Whether a similar passage means template ``k``: its version, and no related licence."""
        own = set(passage)
        return self.numbers[k] <= own and all(
            apart(mine, other, own, self.least) for mine, other in self.relatives[k])

    def best(self, found: list[str]) -> tuple[str, float] | None:
        """The most similar licence for a passage's words, if it is similar enough."""
        pairs, least = len(found) - 1, self.least
        ratio = (2 - least) / least + 1e-9
        if pairs < 1 or pairs > (self.longest - 1) * ratio or (self.shortest - 1) > pairs * ratio:
            return None
        common = sum(map(self.vocabulary.__contains__, found))
        matches = []
        for k, (name, template) in enumerate(self.templates):
            own = len(template) - 1
            if own <= pairs * ratio and pairs <= own * ratio and common >= least * (own + pairs) / 2 - 1e-9:
                similarity = dice(found, template)
                if similarity >= least and self.names(k, found):
                    matches.append((name, similarity))
        return max(matches, key=lambda m: m[1]) if matches else None

    def runs(self, found: list[str], at: np.ndarray, shared: np.ndarray) -> list[tuple[float, int, int, str]]:
        """Similar runs of a template's size: ``(similarity, start, stop, licence)``, best first.

        ``shared`` tells which templates have the word pairs at the places ``at``."""
        matches = []
        for k in np.flatnonzero(shared.sum(axis=0) >= self.least * self.sizes - 1e-9).tolist():
            (name, template), size = self.templates[k], int(self.sizes[k])
            own, need = at[shared[:, k]], int(np.ceil(self.least * size - 1e-9))
            # A best run begins with a shared pair, unless the text ends before the run does.
            close = own[:len(own) - need + 1][own[need - 1:] - own[:len(own) - need + 1] < size]
            for start in np.unique(np.minimum(close, len(found) - 1 - size)).tolist():
                run = found[max(0, start):start + size + 1]
                if start >= 0 and (similarity := dice(run, template)) >= self.least and self.names(k, run):
                    matches.append((similarity, start, start + size + 1, name))
        return sorted(matches, key=lambda m: (-m[0], m[1] - m[2], m[3], m[1]))

    def within(self, text: str, lines: list[list[str]]) -> Iterator[tuple[str, float, int]]:
        """Licences named within lines or across them, with similarity and line."""
        found = [w for line in lines for w in line]
        ids = np.fromiter(map(self.word_ids.get, found, repeat(len(self.word_ids))), np.int64, len(found))
        at = np.flatnonzero(self.any_pair[ids[:-1], ids[1:]])
        if not len(at):
            return
        shared = self.has_pair[ids[at], ids[at + 1]]
        if not (shared.sum(axis=0) >= self.least / (2 - self.least) * self.sizes - 1e-9).any():
            return
        start = line = 0
        for end in [*SENTENCE_END.finditer(text), None]:
            sentence = text[start:end.start() if end else None]
            if match := self.best(words(sentence)):
                yield *match, line + sentence[:len(sentence) - len(sentence.lstrip())].count("\n")
            if end:
                line += text.count("\n", start, end.end())
                start = end.end()
        first_words = np.cumsum([0, *map(len, lines)])
        taken = np.full(len(found), -1)
        names = sorted({name for name, _ in self.templates})
        for similarity, start, stop, name in self.runs(found, at, shared):
            own = names.index(name)
            if np.isin(taken[start:stop], (-1, own)).all():
                taken[start:stop] = own
                yield name, similarity, int(np.searchsorted(first_words, start, "right")) - 1

    def scan(self, text: str) -> dict[str, tuple[float, int]]:
        """Each licence found, with its best similarity and the line where that passage begins."""
        lines = [words(line) for line in text.split("\n")]
        passages = [(k, line) for k, line in enumerate(lines) if line]
        start = 0
        for k in range(len(lines) + 1):
            if k == len(lines) or not lines[k]:
                if k - start > 1:
                    passages.append((start, [w for line in lines[start:k] for w in line]))
                start = k + 1
        if any(not line for line in lines):
            passages.append((0, [w for line in lines for w in line]))
        matches = [(*match, k) for k, passage in passages if (match := self.best(passage))]
        found: dict[str, tuple[float, int]] = {}
        for name, similarity, k in [*matches, *self.within(text, lines)]:
            if similarity > found.get(name, (0.0, 0))[0]:
                found[name] = (similarity, k)
        return found


def licence_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                    least: float = MIN_SIMILARITY) -> DataFrame:
    """``(doc_id, licence, similarity, line)`` for every licence that a document names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LicenceTemplates(templates, least)
        for batch in batches:
            rows = [(doc_id, name, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for name, match in own.scan(text.as_py()).items()]
            columns = zip(*rows) if rows else [()] * 4
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "licence", "similarity", "line"])

    return texts(docs).mapInArrow(run, "doc_id long, licence string, similarity double, line int")
