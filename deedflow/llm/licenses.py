"""Finding license texts in documents with a generalised suffix automaton of license templates.

The automaton holds every run of words of every template.  Reading a document
word by word, it always knows the longest run that ends at the current word
and occurs in some template (the matching statistics).  Short fixed phrases
are recognised from these states; long matches are chained, in the order of
the template, into spans that cover it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deedflow.llm.tables import map_slices, read_table, utf8

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that name a license by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: How notices under the GNU licenses go on after the license's name.
GNU_TERMS = "as published by the free software foundation either version {} of the license or at your option any later version"
GNU_START = "is free software you can redistribute it and or modify it under the terms of the gnu"

#: License notices: their publishers' wording and, for the GNU licenses, also a common short sentence.
TEMPLATES = {
    "agpl-3": f"this program {GNU_START} affero general public license {GNU_TERMS.format('3')}",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-nc-nd": "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license",
    "cc-by-nc-sa": "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license",
    "cc-by-nd": "this work is licensed under a creative commons attribution noderivatives 4 0 international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "gpl-2": ("this work is licensed under the gnu general public license version 2",
              f"this program {GNU_START} general public license {GNU_TERMS.format('2')}"),
    "gpl-3": ("this work is licensed under the gnu general public license version 3",
              f"this program {GNU_START} general public license {GNU_TERMS.format('3')}"),
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl-2.1": f"this library {GNU_START} lesser general public license {GNU_TERMS.format('2 1')}",
    "lgpl-3": f"this library {GNU_START} lesser general public license {GNU_TERMS.format('3')}",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


class SuffixAutomaton:
    """All runs of words of several word sequences, one state per set of places where runs end."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self.extend(last, word, ends)
                ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]  # a shorter run ends wherever a longer one does
        self.ends = [sorted(e) for e in ends]

    def state(self, length: int, follow: dict[bytes, int], link: int, ends: list) -> int:
        self.next.append(dict(follow))
        self.length.append(length)
        self.link.append(link)
        ends.append(set())
        return len(self.next) - 1

    def split(self, before: int, word: bytes, ends: list) -> int:
        """The state for the longest run of ``before`` followed by ``word``, made if it shares one."""
        old = self.next[before][word]
        if self.length[old] == self.length[before] + 1:
            return old
        new = self.state(self.length[before] + 1, self.next[old], self.link[old], ends)
        self.link[old] = new
        while before >= 0 and self.next[before].get(word) == old:
            self.next[before][word] = new
            before = self.link[before]
        return new

    def extend(self, last: int, word: bytes, ends: list) -> int:
        if word in self.next[last]:
            return self.split(last, word, ends)
        new = self.state(self.length[last] + 1, {}, 0, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self.split(last, word, ends)
        return new

    def matches(self, words: list[bytes], start: int, stop: int):
        """For each word from ``start``: its place, the state and the length of the longest run that ends there."""
        state = length = 0
        for at in range(start, stop):
            word = words[at]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length


class LicenseScanner:
    """Finds phrases and covered template spans in the words of a document."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str | tuple[str, ...]], least_match: int,
                 least_cover: float, gap: int):
        wordings = [(label, text) for label, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.labels = [*phrases, *(label for label, _ in wordings)]
        sequences = [text.encode().split() for text in [*phrases.values(), *(text for _, text in wordings)]]
        self.automaton, self.sizes = SuffixAutomaton(sequences), [len(s) for s in sequences]
        self.known = {word for s in sequences for word in s}
        self.n_phrases, self.shortest = len(phrases), min(least_match, *self.sizes)
        self.least_match, self.least_cover, self.gap = least_match, least_cover, gap
        #: Per state, the phrases that its runs end with: those of its own and of its suffixes.
        self.whole = [[] for _ in self.automaton.ends]
        for state in sorted(range(1, len(self.whole)), key=self.automaton.length.__getitem__):
            own = [(i, self.sizes[i]) for i, end in self.automaton.ends[state]
                   if i < self.n_phrases and end == self.sizes[i] <= self.automaton.length[state]]
            self.whole[state] = own + self.whole[self.automaton.link[state]]

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Number of words; places of phrases as (start, phrase); spans as (start, end, template, cover)."""
        words = WORD.findall(text.lower())
        places, runs, at = [], [], 0
        known = self.known
        inside = [i for i, word in enumerate(words) if word in known]
        first = 0
        for i in range(1, len(inside) + 1):  # stretches of words that occur in templates
            if i == len(inside) or inside[i] != inside[i - 1] + 1:
                if i - first >= self.shortest:
                    self.read(words, inside[first], inside[i - 1] + 1, places, runs)
                first = i
        return len(words), places, self.chain(runs)

    def read(self, words: list[bytes], start: int, stop: int, places: list, runs: list) -> None:
        longest = None
        for at, state, length in self.automaton.matches(words, start, stop):
            places.extend((at + 1 - size, i) for i, size in self.whole[state] if size <= length)
            if longest and length != longest[2] + 1:
                runs.append(longest)
            longest = (at, state, length) if length >= self.least_match else None
        if longest:
            runs.append(longest)

    def chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Join long matches that follow each other in a document and in a template; keep chains that cover it."""
        open_, done = {}, []
        for at, state, length in runs:
            start, places = at + 1 - length, {}
            for i, end in self.automaton.ends[state]:
                if i >= self.n_phrases and end >= length:
                    places.setdefault(i, []).append(end)
            for i, ends in places.items():  # a match counts once, wherever the template repeats its words
                chain = open_.get(i)
                later = [end for end in ends if end > chain[2]] if chain and start - chain[1] <= self.gap else []
                if later:
                    end = min(later)
                    open_[i] = (chain[0], at + 1, end, chain[3] + min(length, end - chain[2]))
                else:
                    if chain:
                        done.append((i, *chain))
                    open_[i] = (start, at + 1, min(ends), length)
        done += [(i, *chain) for i, chain in open_.items()]
        return sorted((start, stop, i, covered / self.sizes[i]) for i, start, stop, _, covered in done
                      if covered >= self.least_cover * self.sizes[i])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str | tuple[str, ...]] | None = None,
                  least_match: int = 5, least_cover: float = 0.7, gap: int = 12) -> DataFrame:
    """Phrases and license spans of every document, with the words where they start and end.

    ``phrases`` are found wherever their words stand in a row.  A template's
    span consists of matches of ``least_match`` words or more, at most ``gap``
    words apart, that together cover ``least_cover`` of the template.  A license
    can have several templates.  A null
    text has no words and no matches; every input row gives one row.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates

    def make():
        scanner = LicenseScanner(phrases, templates, least_match, least_cover, gap)

        def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                n_words, places, spans = scanner.scan(text)
                base = sorted({scanner.labels[i] for _, i in places})
                found = sorted({*base, *(scanner.labels[i] for _, _, i, _ in spans)})
                starts = [start for start, _ in places]
                out.append((doc_id, n_words, len(places), min(starts, default=None), max(starts, default=None),
                            ",".join(base), ",".join(found), min(1.0, max((s[3] for s in spans), default=float(bool(places)))),
                            [{"label": scanner.labels[i], "start": a, "end": b, "cover": c} for a, b, i, c in spans]))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])
        types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
        names = ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score", "spans"]
        return scan

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, "
                      "labels string, score double, spans array<struct<label:string,start:long,end:long,cover:double>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and spans of every document, with the phrase figures under their report names."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})
