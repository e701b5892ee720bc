"""Licence notices in texts, found through one suffix automaton of all notices.

The automaton holds every run of words of every notice.  Reading a text through
it gives, at each word, the longest run ending there that some notice contains
(the matching statistics).  Long runs of one notice are chained into spans, so a
notice is still recognised when words were changed, added or lost.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.texts import ALPHANUMERIC, annotated, hashed_words, word_groups

# Wording by which a text names its licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices of common licences, or their opening passages where these tell the licence, with their labels.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met"""),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation"""),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License"),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
    General Public License as published by the Free Software Foundation"""),
    ("agpl", "This work is licensed under the GNU Affero General Public License"),
    ("agpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
    General Public License as published by the Free Software Foundation"""),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one at"""),
    ("epl-2", """This program and the accompanying materials are made available under the terms of the Eclipse Public License
    2.0 which is available at"""),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
    this work"""),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0."),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
)
SHORTEST_RUN = 4
LARGEST_GAP = 12
LEAST_COVERED = 0.7


class State:
    """A class of word runs that end at the same places of the notices."""

    __slots__ = ("length", "link", "next", "ends", "phrases")

    def __init__(self, length: int, link: int, following: dict[int, int]):
        self.length, self.link, self.next = length, link, following
        self.ends: dict[int, int] = {}  # notice: one place where the runs end
        self.phrases: list[tuple[int, int]] = []  # (words, phrase) of phrases that end these runs


class Notices(NamedTuple):
    """Phrases and notices as given, for building the automaton where it is used."""

    phrases: tuple[tuple[str, str], ...]
    notices: tuple[tuple[str, str], ...]


def words_of(text: str) -> np.ndarray:
    return hashed_words(text.encode().translate(ALPHANUMERIC))[1]


def suffix_automaton(texts: list[list[int]]) -> list[State]:
    """The generalised suffix automaton of several texts; state 0 is the empty run."""
    states = [State(0, -1, {})]

    def extend(last: int, word: int) -> int:
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is None:
            states.append(State(states[last].length + 1, 0, {}))
            made = len(states) - 1
            while last >= 0 and word not in states[last].next:
                states[last].next[word] = made
                last = states[last].link
            if last < 0:
                return made
            known = states[last].next[word]
            if states[known].length == states[last].length + 1:
                states[made].link = known
                return made
        else:
            made = None
        states.append(State(states[last].length + 1, states[known].link, dict(states[known].next)))
        split = len(states) - 1
        while last >= 0 and states[last].next.get(word) == known:
            states[last].next[word] = split
            last = states[last].link
        states[known].link = split
        if made is None:
            return split
        states[made].link = split
        return made

    for number, text in enumerate(texts):
        last = 0
        for place, word in enumerate(text):
            last = extend(last, word)
    # A text's prefixes show where its runs end; shorter runs end there too.
    for number, text in enumerate(texts):
        at = 0
        for place, word in enumerate(text):
            at = states[at].next[word]
            up = at
            while up > 0 and number not in states[up].ends:
                states[up].ends[number] = place + 1
                up = states[up].link
    return states


def _scanner(given: Notices):
    texts = [words_of(text) for text, _ in given.phrases] + [words_of(text) for _, text in given.notices]
    phrase_labels = [label for _, label in given.phrases]
    labels = phrase_labels + [label for label, _ in given.notices]
    vocabulary = np.unique(np.concatenate(texts))
    numbered = [np.searchsorted(vocabulary, text).tolist() for text in texts]
    states = suffix_automaton(numbered)
    for number in range(len(phrase_labels)):
        at = 0
        for word in numbered[number]:
            at = states[at].next[word]
        states[at].phrases.append((len(numbered[number]), number))
    for state in sorted(states[1:], key=lambda state: state.length):
        state.phrases += states[state.link].phrases
    shortest = min(SHORTEST_RUN, *map(len, numbered[: len(phrase_labels)]))

    def read(words: list[int], first: int, places: list, runs: dict[int, list]) -> None:
        """Matching statistics of neighbouring known words; ``first`` is the place of the first."""
        at, length = 0, 0
        for place, word in enumerate([*words, -1], first + 1):
            before, held = at, length
            while at and word not in states[at].next:
                at = states[at].link
                length = states[at].length
            if word in states[at].next:
                at, length = states[at].next[word], length + 1
            if length <= held and held >= SHORTEST_RUN:
                for notice, end in states[before].ends.items():
                    runs[notice].append((place - 1 - held, held, end - held))
            for size, phrase in states[at].phrases:
                if length >= size:
                    places.append((place - size, phrase))

    def spans(runs: dict[int, list]) -> list[dict[str, object]]:
        """Chains of runs in notice order that cover enough of their notice; where several overlap, the best one.

        Notices of one family differ by a word or two, so the best is the one with
        the most words found, and then the one with the fewest missing.
        """
        found: list[tuple[int, float, dict[str, object]]] = []
        for notice, parts in runs.items():
            chain: list = []
            for start, length, inside in [*sorted(parts), (1 << 60, 0, 0)]:
                if chain:
                    last_start, last_length, last_inside = chain[-1]
                    end = last_start + last_length
                    if start - end <= LARGEST_GAP and inside > last_inside:
                        chain.append((start, length, inside))
                        continue
                    covered: set[int] = set()
                    for _, size, at in chain:
                        covered.update(range(at, at + size))
                    part = len(covered) / len(numbered[notice])
                    if part >= LEAST_COVERED:
                        span = {"label": labels[notice], "first_word": chain[0][0], "words": end - chain[0][0], "covered": part}
                        found.append((len(covered), part, span))
                chain = [(start, length, inside)]
        chosen: list[tuple[int, int, dict[str, object]]] = []  # apart from each other, in text order
        for _, _, span in sorted(found, key=lambda entry: (-entry[0], -entry[1], entry[2]["first_word"], entry[2]["label"])):
            start, end = span["first_word"], span["first_word"] + span["words"]
            at = bisect(chosen, start, key=lambda entry: entry[0])
            if (not at or chosen[at - 1][1] <= start) and (at == len(chosen) or chosen[at][0] >= end):
                chosen.insert(at, (start, end, span))
        return [span for _, _, span in chosen]

    def scan(batch: list[bytes | None]) -> dict[str, object]:
        counts, phrases, notices = np.zeros(len(batch), np.int64), [[] for _ in batch], [[] for _ in batch]
        for first, last, hashes, bounds in word_groups(batch, ALPHANUMERIC):
            counts[first:last] = np.diff(bounds)
            if not len(hashes):
                continue
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == hashes)
            owner = np.searchsorted(bounds, known, side="right") - 1
            cuts = np.flatnonzero((np.diff(known, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
            sizes = np.diff(cuts, append=len(known))
            found: dict[int, tuple[list, dict]] = {}
            for cut, size in zip(cuts[sizes >= shortest].tolist(), sizes[sizes >= shortest].tolist()):
                row = int(owner[cut])
                places, runs = found.setdefault(row, ([], defaultdict(list)))
                read(at[known[cut : cut + size]].tolist(), int(known[cut] - bounds[row]), places, runs)
            for row, (places, runs) in found.items():
                phrases[first + row] = [{"label": phrase_labels[phrase], "first_word": place} for place, phrase in places]
                notices[first + row] = spans(runs)
        return {"n_words": counts, "phrases": phrases, "notices": notices}

    return scan


def find_licences(documents: DataFrame, keep: list[str], text: str = "text", into: str = "licences", phrases: dict[str, str] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The columns ``keep`` and a struct ``into`` with what each text says of its licence.

    ``phrases`` lists every place of a known phrase and ``notices`` the spans
    covered by a notice, with the covered part; ``n_words`` counts the text's
    words.  Words count from 0.  Null and empty texts have none.
    """
    given = Notices(tuple(phrases.items()), tuple(notices))
    fields = (
        "n_words long, phrases array<struct<label: string, first_word: long>>, "
        "notices array<struct<label: string, first_word: long, words: long, covered: double>>"
    )
    return annotated(documents, text, keep, into, fields, lambda: _scanner(given))


def _joined(labels: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_licences(documents, ["doc_id"]).select("doc_id", "licences.*")
    places, labels = F.col("phrases.first_word"), F.col("phrases.label")
    covered = F.coalesce(F.array_max("notices.covered"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        _joined(labels).alias("base_labels"),
        _joined(F.concat(labels, F.col("notices.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(covered).alias("score"),
        F.size("notices").alias("n_notices"),
    )
