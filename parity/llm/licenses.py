"""License notices in documents, found by matching license templates word by word.

A template is license wording with two kinds of markup: ``<<optional>> ...
<<end>>`` encloses words that a text may leave out, and ``<<any N>>`` stands
for up to N replaceable words, such as a copyright holder.  All other words
are mandatory and must stand in the text exactly, whatever its punctuation and
case.  Templates compile to automata over words, which run from each place
where a template's opening words occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from parity.llm.texts import plain_words, read_table, text_column

# Names whose bare mention labels a text.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and
    associated documentation files the software to deal in the software without restriction including without
    limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
    software and to permit persons to whom the software is furnished to do so subject to the following conditions
    the above copyright notice and this permission notice <<optional>> including the next paragraph <<end>> shall
    be included in all copies or substantial portions of the software"""
_AS_IS = """the software is provided as is without warranty of any kind express or implied including but not limited to the
    warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <<any 20>> be
    liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of
    or in connection with the software or the use or other dealings in the software"""
_BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met <<optional>> 1 <<end>> redistributions of source code must retain the above copyright
    notice this list of conditions and the following disclaimer <<optional>> 2 <<end>> redistributions in binary form
    must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation
    and or other materials provided with the distribution"""
_NO_ENDORSEMENT = """neither <<any 24>> nor the names of <<any 4>> contributors may be used to endorse or promote
    products derived from this software without specific prior written permission"""

# Notices by SPDX identifier, with the markup described above.  Where several match from the same word on, the longest counts.
TEMPLATES = [
    ("Apache-2.0", """licensed under the apache license <<optional>> version <<end>> 2.0 <<optional>> the license
        you may not use this file except in compliance with the license
        <<optional>> you may obtain a copy of the license at <<any 8>> <<end>> <<end>>"""),
    *[
        (f"{label}-{number}", f"gnu {name} license {wording}{version}")
        for label, name, version, number in (
            ("GPL", "general public", "2", "2.0"), ("GPL", "general public", "3", "3.0"),
            ("LGPL", "library general public", "2", "2.0"), ("LGPL", "lesser general public", "2.1", "2.1"),
            ("LGPL", "lesser general public", "3", "3.0"), ("AGPL", "affero general public", "3", "3.0"),
        )
        for wording in (
            "v", "<<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version ",
        )
    ],
    ("CC-BY-4.0", "licensed under <<optional>> a <<end>> cc by 4.0"),
    ("CC-BY-SA-4.0", "licensed under <<optional>> a <<end>> cc by sa 4.0"),
    ("CC-BY-NC-4.0", "licensed under <<optional>> a <<end>> cc by nc 4.0"),
    ("CC-BY-ND-4.0", "licensed under <<optional>> a <<end>> cc by nd 4.0"),
    ("CC-BY-4.0", "licensed under <<optional>> a <<end>> creative commons attribution 4.0 international license"),
    ("MPL-2.0", "subject to the terms of the mozilla public license v 2.0"),
    ("MIT", "released under the mit license"),
    ("MIT", "licensed under the mit license"),
    ("MIT", f"{_MIT} {_AS_IS}"),
    ("JSON", f"{_MIT} the software shall be used for good not evil {_AS_IS}"),
    ("ISC", """permission to use copy modify and <<optional>> or <<end>> distribute this software for any purpose with
        or without fee is hereby granted provided that the above copyright notice and this permission notice appear in
        all copies"""),
    ("X11", f"""{_MIT} {_AS_IS} except as contained in this notice <<any 24>> shall not be used in advertising
        or otherwise to promote the sale use or other dealings in this software without prior written authorization"""),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} <<optional>> 3 <<end>> {_NO_ENDORSEMENT}"),
    ("BSD-3-Clause", f"""{_BSD} <<optional>> 3 <<end>> <<any 24>> may not be used to
        endorse or promote products derived from this software without specific prior written permission"""),
    ("BSD-4-Clause", f"""{_BSD} <<optional>> 3 <<end>> all advertising materials mentioning features or use of this
        software must display the following acknowledgement this product includes software developed by <<any 20>>
        <<optional>> 4 <<end>> {_NO_ENDORSEMENT}"""),
]


class Automaton:
    """A compiled template: states are places in its wording, words lead from one to the next."""

    def __init__(self, template: str) -> None:
        self.words: dict[int, tuple[bytes | None, int]] = {}  # state -> (word or None for any, next state)
        self.jumps: dict[int, list[int]] = {}  # state -> states reached without a word
        state, open_at, opening, plain = 0, [], [], True
        for markup, number, wording in re.findall(r"<<(optional|end|any)\s*(\d*)>>|([^<]+)", template):
            if markup == "optional":
                open_at.append(state)
                plain = False
            elif markup == "end":
                self.jumps.setdefault(open_at.pop(), []).append(state)
            elif markup == "any":
                plain = False
                last = state + int(number)
                for state in range(state, last):
                    self.words[state] = (None, state + 1)
                    self.jumps.setdefault(state, []).append(last)
                state = last
            for word in plain_words(wording.encode()):
                self.words[state] = (word, state + 1)
                state += 1
                if plain:
                    opening.append(word)
        if not opening or open_at:
            raise ValueError("a template starts with mandatory words and closes its optional regions")
        self.accepts, self.opening = state, b" " + b" ".join(opening) + b" "

    def _settle(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            new = [s for s in self.jumps.get(todo.pop(), ()) if s not in states]
            states.update(new)
            todo += new
        return states

    def length(self, words: list[bytes], start: int) -> int:
        """How many words the template covers at most in the text from this word on; 0 where it does not stand in full."""
        states, length = self._settle({0}), 0
        for n, word in enumerate(words[start:start + len(self.words)], 1):
            states = self._settle({
                to for wanted, to in (self.words[s] for s in states if s in self.words) if wanted in (None, word)
            })
            if self.accepts in states:
                length = n
            if not states:
                break
        return length

    def matches(self, words: list[bytes], start: int) -> bool:
        """Does the whole template stand in the text from this word on?"""
        return self.length(words, start) > 0


def places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which a phrase stands; both have a space before, between and after words."""
    at, counted, number = line.find(phrase), 0, 0
    while at >= 0:
        number += line.count(b" ", counted, at)
        counted = at
        yield number
        at = line.find(phrase, at + 1)


@cache
def _scanner():
    phrases = [(b" " + p.encode() + b" ", label) for p, label in PHRASES.items()]
    automata = [(Automaton(t), label) for label, t in TEMPLATES]

    def scan(text: bytes) -> tuple:
        words = plain_words(text)
        line = b" " + b" ".join(words) + b" "
        starts, base = [], set()
        for phrase, label in phrases:
            if here := list(places(line, phrase)):
                starts += here
                base.add(label)
        longest: dict[int, tuple[int, str]] = {}
        for automaton, label in automata:
            for i in places(line, automaton.opening):
                length = automaton.length(words, i)
                if length > longest.get(i, (0, ""))[0]:
                    longest[i] = length, label
        found = {label for _, label in longest.values()}
        return (
            len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | found)), 1.0 if found else 0.5 if base else 0.0,
        )

    return scan


license_scan = text_column(
    _scanner,
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    raw=True,
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels per document: names mentioned, and notices that match a template in full.

    ``n_base`` counts the places of license names, ``first_word`` and
    ``last_word`` are the first and last of them (NULL without any),
    ``labels`` adds the SPDX identifiers of matched templates to
    ``base_labels``, and ``score`` is 1 for a matched template, 0.5 for a name
    alone, else 0.  A NULL text counts as empty; repeated rows each get theirs.
    """
    return docs.select("doc_id", license_scan("text").alias("scan")).select("doc_id", "scan.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses does each document of the folder name or carry?"""
    return scan_licenses(read_table(spark, folder, "documents"))
