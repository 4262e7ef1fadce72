"""Finding licence notices with templates that mark optional and replaceable wording.

A template is plain text with the usual markup of licence lists: ``<<beginOptional>>`` and
``<<endOptional>>`` enclose words that may be missing, ``<<var;words=N>>`` stands for one to N words of
any kind. Each template becomes an automaton over words. A text matches where its words lead the
automaton to the end, so all mandatory wording must stand there exactly and in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.llm.batches import binary_rows, map_batches, read_table, slices, texts_of
from ledgerloom.llm.decontaminate import WORD_BYTES, Words

# Names of licences, and the labels that they give.
NAMES = {"mit": "MIT License", "apache": "Apache License", "gpl": "General Public License"}

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: <<beginOptional>><<var;words=1>><<endOptional>> Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    <<beginOptional>><<var;words=1>><<endOptional>> Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;words=20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
    BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
    IN NO EVENT SHALL <<var;words=20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA,
    OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
    ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"""

# Wording by which a text puts itself under a licence.
NOTICES = {
    "mit-notice": "<<beginOptional>>Licensed<<endOptional>><<beginOptional>>Released<<endOptional>> under the "
                  "<<beginOptional>>terms of the<<endOptional>> MIT License",
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this <<var;words=4>>
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<var;words=20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE""",
    "bsd-2-clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_CONDITIONS + """ <<beginOptional>><<var;words=1>><<endOptional>> Neither the name of
        <<var;words=25>> may be used to endorse or promote products derived from this software without specific prior
        written permission. """ + BSD_DISCLAIMER,
    "isc": """Permission to use, copy, modify, <<beginOptional>>and<<endOptional>><<beginOptional>>/or<<endOptional>>
        distribute this software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
        <<var;words=20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;words=20>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
        ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE""",
    "mpl-2.0": """Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at <<var;words=2>> mozilla.org/MPL/2.0""",
    "gpl-header": """free software; you can redistribute it and/or modify it under the terms
        of the GNU <<beginOptional>>Lesser<<endOptional>><<beginOptional>>Library<<endOptional>>
        <<beginOptional>>Affero<<endOptional>> General Public License <<beginOptional>>version <<var;words=2>><<endOptional>>
        as published by the Free Software Foundation<<beginOptional>>, either<<endOptional>>
        <<beginOptional>>version <<var;words=2>> of the License<<endOptional>>""",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU "
                  "<<beginOptional>>Lesser<<endOptional>><<beginOptional>>Affero<<endOptional>> General Public "
                  "License<<beginOptional>>, version <<var;words=1>><<endOptional>>",
    "cc-by-nc-4.0": "Licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0",
    "cc-by-4.0": "Licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0",
    "all-rights-reserved": "<<beginOptional>>Copyright <<var;words=8>><<endOptional>> All rights reserved",
}

CURLY_QUOTES = re.compile(rb"\xe2\x80[\x98-\x9f]")
MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(?:;words=(\d+))?>>")


def words_in(text: str) -> list[bytes]:
    return WORD_BYTES[np.frombuffer(text.encode(), np.uint8)].tobytes().replace(b"\0", b" ").split()


@dataclass
class Automaton:
    """States are numbers; the last one accepts. ``None`` as a word stands for any word."""

    label: str
    steps: list[dict[bytes | None, int]] = field(default_factory=list)
    skips: list[set[int]] = field(default_factory=list)

    def state(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that follow from them without a word."""
        waiting, found = list(states), set(states)
        while waiting:
            new = self.skips[waiting.pop()] - found
            found |= new
            waiting += new
        return found

    def openings(self) -> set[bytes]:
        """The words that a match can begin with."""
        words = {w for s in self.reach({0}) for w in self.steps[s]}
        if None in words or len(self.steps) - 1 in self.reach({0}):
            raise ValueError(f"template {self.label} must begin with a word")
        return words

    def match(self, words: Words, at: int, last: int) -> int:
        """The number of words of the longest match that begins at ``at``, or 0."""
        states, length, n = self.reach({0}), 0, 0
        while states and at + n < last:
            word = CURLY_QUOTES.sub(b"", words.text(at + n, 1))
            states = self.reach({s[key] for s in map(self.steps.__getitem__, states) for key in (word, None) if key in s})
            n += 1
            if len(self.steps) - 1 in states:
                length = n
        return length


def compile_template(label: str, template: str) -> Automaton:
    automaton = Automaton(label)
    current, opened, done = automaton.state(), [], 0

    def add(words: list[bytes | None]) -> None:
        nonlocal current
        for word in words:
            after = automaton.state()
            automaton.steps[current][word] = after
            current = after

    for mark in MARKUP.finditer(template):
        add(words_in(template[done: mark.start()]))
        done = mark.end()
        if mark[1] == "var":
            passed = []
            for _ in range(int(mark[2] or 1)):
                add([None])
                passed.append(current)
            for state in passed[:-1]:
                automaton.skips[state].add(current)
        elif mark[1] == "beginOptional":
            opened.append(current)
        else:
            # A state of its own, so that what follows is not entered from inside the region.
            after = automaton.state()
            automaton.skips[current].add(after)
            automaton.skips[opened.pop()].add(after)
            current = after
    add(words_in(template[done:]))
    if opened:
        raise ValueError(f"template {label} has an open optional region")
    end = automaton.state()
    automaton.skips[current].add(end)
    return automaton


def license_notices(docs: DataFrame, templates: dict[str, str]) -> DataFrame:
    """Where each template matches: ``doc_id, n_words, matches`` for every row of ``docs``.

    ``matches`` holds ``label, start, words`` for every word at which a template begins to match, in
    the order of ``start``. Null and empty texts have no words. Templates are few and short, so
    they travel with the tasks.
    """
    automata = [compile_template(label, text) for label, text in templates.items()]
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, offsets = binary_rows(batch["text"])
        by_opening: dict[bytes, list[Automaton]] = {}
        for automaton in automata:
            for word in automaton.openings():
                by_opening.setdefault(word, []).append(automaton)
        joined = b" ".join(by_opening)
        wanted = np.sort(Words(np.frombuffer(joined, np.uint8), np.array([0, len(joined)])).hashes)
        counts, matches = [], []
        for low, high in slices(np.diff(offsets)):
            words = Words(flat[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low])
            counts.append(words.counts)
            found: list[list[dict]] = [[] for _ in range(high - low)]
            place = np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)
            for at in np.flatnonzero(wanted[place] == words.hashes).tolist():
                doc = int(np.searchsorted(words.first, at, "right")) - 1
                for automaton in by_opening.get(words.text(at, 1), ()):
                    if n := automaton.match(words, at, int(words.text_end[at])):
                        found[doc].append({"label": automaton.label, "start": at - int(words.first[doc]), "words": n})
            matches += found
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(counts)), pa.array(matches, kind)],
                                          ["doc_id", "n_words", "matches"])

    rows = texts_of(docs).withColumn("text", F.col("text").cast("binary"))
    return map_batches(rows, scan, "doc_id long, n_words long, "
                                   "matches array<struct<label: string, start: long, words: long>>")


def license_labels_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or are put under.

    ``score`` is 1 where a notice puts the text under a licence, 0.5 where a licence is only named,
    else 0.
    """
    found = license_notices(read_table(spark, folder, "documents"), NAMES | NOTICES)
    named = F.filter("matches", lambda m: m["label"].isin(*NAMES))
    starts = F.transform(named, lambda m: m["start"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: ~m["label"].isin(*NAMES)), 1.0).when(F.size(named) > 0, 0.5)
        .otherwise(0.0).alias("score"))
