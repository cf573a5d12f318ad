"""Licence scans with a generalised suffix automaton over the words of licence texts.

A document's words stream through the automaton, which knows at every word the longest
run that also stands in a template (its matching statistics). Long matches are chained
in the order of the template, and a template counts as found when its chained matches
cover enough of it. Licences quote each other, so where spans of several templates
overlap, the one with the most matched words stands.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Sentences of common licences and their notices, in the licences' own words.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "apache license version 2 0 january 2004": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "the gnu general public license is a free copyleft license for software and other kinds of works": "gpl-3",
    "gnu general public license version 2 june 1991": "gpl-2",
    "is licensed under the gnu lesser general public license": "lgpl",
    "is licensed under the gnu lesser general public license version 3": "lgpl-3",
    "is licensed under the gnu lesser general public license version 2 1": "lgpl-2.1",
    "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "free software you can redistribute it and or modify it under the terms of the gnu library general public license": "lgpl",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu "
    "general public license": "lgpl-3",
    "gnu lesser general public license version 2 1 february 1999 copyright c": "lgpl-2.1",
    "gnu library general public license version 2 june 1991": "lgpl-2",
    "is licensed under the gnu affero general public license": "agpl",
    "is licensed under the gnu affero general public license version 3": "agpl-3",
    "free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "the gnu affero general public license is a free copyleft license for software and other kinds of works": "agpl-3",
    "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation "
    "license": "gfdl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license version 1 1": "mpl-1.1",
    "the contents of this file are subject to the mozilla public license version 1 1 the license you may not use this file "
    "except in compliance with the license you may obtain a copy of the license at": "mpl-1.1",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "the accompanying program is provided under the terms of this eclipse public license agreement": "epl",
    "the contents of this file are subject to the terms of the common development and distribution license": "cddl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this work is licensed under a creative commons attribution sharealike": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "the intent of this document is to state the conditions under which a package may be copied": "artistic",
    "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
    "for any damages arising from the use of this software": "zlib",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
}
MIN_MATCH = 3  # words; fewer if a template is shorter
MAX_GAP = 8  # words between chained matches
COVER = 0.8  # share of a template that must be matched
SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, " \
       "spans array<struct<label: string, first_word: long, last_word: long, cover: double>>"

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all other characters from U+0080 on, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All word runs of several templates."""

    def __init__(self, templates: list[tuple[str, str]], phrases: int):
        self.labels = [label for _, label in templates]
        texts = [words_of(text) for text, _ in templates]
        self.lengths = [len(words) for words in texts]
        self.least = min(MIN_MATCH, *self.lengths)
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template, words in enumerate(texts):
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, self.vocabulary.setdefault(word, len(self.vocabulary) + 1))
                ends[state].append((template, at + 1))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= self.least:
                ends[self.link[state]].extend(ends[state])
        #: where a state's runs end in the templates
        self.ends = {s: sorted(set(e)) for s, e in ends.items() if self.length[s] >= self.least}
        #: whole phrases that a state's longest run ends with
        self.phrases: dict[int, list[int]] = {}
        whole = defaultdict(list)
        for p in range(phrases):
            state = 0
            for word in texts[p]:
                state = self.next[state][self.vocabulary[word]]
            whole[state].append(p)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.phrases[state] = whole[state] + self.phrases.get(self.link[state], [])

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The successor of a state by a word, cut off so that it holds no longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def scan(self, text: str | None) -> tuple:
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), "int32", len(words))
        edges = np.flatnonzero(np.diff(ids > 0, prepend=False, append=False))
        places: list[tuple[int, int]] = []
        matches = defaultdict(list)
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start < self.least:
                continue
            found = list(self.statistics(ids[start:end].tolist()))
            for i, (state, length) in enumerate(found):
                if length < self.least:
                    continue
                places += [(start + i + 1 - self.lengths[p], p) for p in self.phrases[state] if length >= self.lengths[p]]
                if i + 1 == len(found) or found[i + 1][1] <= length:  # the match goes no further
                    for template, at in self.ends[state]:
                        matches[template].append((start + i + 1, at, length))
        chains = [(n, min(1.0, n / self.lengths[t]), first, end, t)
                  for t, m in matches.items() for first, end, n in self._chains(m)]
        spans = self._standing([c for c in chains if c[1] >= COVER])
        starts = sorted(at for at, _ in places)
        base = {self.labels[p] for _, p in places}
        return (len(words), len(places), starts[0] if starts else None, starts[-1] if starts else None,
                ",".join(sorted(base)), ",".join(sorted(base | {s["label"] for s in spans})),
                max((c[1] for c in chains), default=0.0), spans)

    @staticmethod
    def _chains(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """First word, end and number of matched words of chains in a template's own order, the best up to each match."""
        found = []
        chains: list[tuple[int, int, int, int]] = []  # end in the text, end in the template, words covered, first word
        for end, at, n in matches:
            chains = [c for c in chains if end - n - c[0] <= MAX_GAP]
            covered, first = n, end - n
            for text_end, template_end, so_far, start in chains:
                fresh = min(n, at - template_end, end - text_end)
                if fresh > 0 and so_far + fresh > covered:
                    covered, first = so_far + fresh, start
            chains.append((end, at, covered, first))
            found.append((first, end, covered))
        return found

    def _standing(self, chains: list[tuple[int, float, int, int, int]]) -> list[dict]:
        """Spans in text order: of chains that overlap, the one with most words, then the best covered."""
        taken: list[int] = []  # first words and ends of the spans that stand, in turn
        spans = []
        for _, cover, first, end, template in sorted(chains, key=lambda c: (-c[0], -c[1], c[2:])):
            at = bisect_right(taken, first)
            if at % 2 == 0 and (at == len(taken) or end <= taken[at]):
                taken[at:at] = [first, end]
                spans.append({"label": self.labels[template], "first_word": first, "last_word": end - 1, "cover": cover})
        return sorted(spans, key=lambda s: s["first_word"])


@lru_cache(maxsize=4)
def automaton(templates: tuple[tuple[str, str], ...]) -> SuffixAutomaton:
    return SuffixAutomaton([*PHRASES.items(), *templates], len(PHRASES))


def scan_licences(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Licence findings per document: places of the naming phrases, their labels, the labels
    with those of covered templates, the best share of a template covered, and each covered
    span with its label, first and last word and share. Null texts have no words and no
    labels (empty strings).

    ``templates`` (``label``, ``text``) are looked for in place of ``TEMPLATES``; every task
    holds all of them.
    """
    rows = TEMPLATES.items() if templates is None else (
        (r.text, r.label) for r in templates.select("text", "label").distinct().collect() if r.label and words_of(r.text))
    known = tuple(sorted(rows))

    @F.pandas_udf(SCAN)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
        found_by = automaton(known)
        for texts in batches:
            found = pd.DataFrame([found_by.scan(t) for t in texts], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
