"""Licence notices in documents: short phrases, and blocks of text that hold most of the
words of a known notice.

A block matches a template when at least ``THRESHOLD`` of the template's distinct words
occur in it.  Then it must hold one of the template's rarest words (all but the number that
may be missing), rare as counted over the whole corpus; so only blocks around those words are
looked at, those with too few words are passed over, and the rest are counted exactly.
Words that tell one licence from another, such as its name, may not be among the missing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphsets.llm.texts import BY_LETTER, Vocabulary, corpus_counts, grouped, map_batches, split_words, text_slices, words_of

THRESHOLD = 0.8

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Public wordings by which texts state their licence.
TEMPLATES = {
    "apache": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
               "compliance with the License.",
               "Licensed under the Apache License, Version 2.0."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction',
            "Released under the MIT License."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


#: Words by which notices of different licences differ; a block must have those of its template.
TELLING = "apache attribution gnu mit mozilla nc noncommercial"


class Template:
    """The distinct words of a notice, rarest first."""

    def __init__(self, label: str, text: str):
        self.label, words = label, words_of(text, BY_LETTER)
        self.length, self.words = len(words), np.unique(words)
        self.telling = np.intersect1d(self.words, words_of(TELLING, BY_LETTER))

    def order(self, vocabulary: Vocabulary, counts: np.ndarray, threshold: float) -> None:
        numbers = vocabulary.number(self.words)
        numbers = numbers[np.lexsort((numbers, counts[numbers]))]
        self.needed = math.ceil(threshold * len(numbers) - 1e-9)
        self.rank = np.full(len(vocabulary), len(numbers))  # by number in the vocabulary
        self.rank[numbers] = np.arange(len(numbers))
        self.must = self.rank[vocabulary.number(self.telling)]

    def match(self, at: np.ndarray, number: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, block, share of the words) of all matching blocks.  Block ``k`` of a text
        has the words from ``k`` times the template's length on, twice that many."""
        size, rank = len(self.words), self.rank[number]
        at, rank = at[rank < size], rank[rank < size]
        text = np.searchsorted(first, at, "right") - 1
        # Each word lies in two blocks; the text's first block also serves as the one before.
        key = np.concatenate([first[text] + (k := (at - first[text]) // self.length), first[text] + np.maximum(k - 1, 0)])
        rank, text = np.tile(rank, 2), np.tile(text, 2)
        room = first[text + 1] - first[text] - (key - first[text]) * self.length
        near = np.isin(key, key[rank <= size - self.needed]) & (room >= self.needed)
        key, rank = np.unique(np.stack([key[near], rank[near]]), axis=1)
        for word in self.must:
            has = np.isin(key, key[rank == word])
            key, rank = key[has], rank[has]
        key, n = np.unique(key, return_counts=True)
        key, n = key[n >= self.needed], n[n >= self.needed]
        text = np.searchsorted(first, key, "right") - 1
        return text, key - first[text], n / size


def scan_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """``doc_id, n_words, phrases, notices`` for every document.

    ``phrases`` are the places (``label``, and ``word``, the number of its first word) where
    a phrase's words stand in a row, and ``notices`` the blocks (``label, begin, end, score``;
    words from ``begin`` to before ``end``) that hold at least ``threshold`` of a template's
    words, with all of those that are ``TELLING``.  Words are runs of letters and digits, with A-Z lower-cased; a null or empty text
    has none.
    """
    known = [Template(label, t) for label, texts in sorted(templates.items()) for t in texts]
    vocabulary = Vocabulary(np.concatenate([t.words for t in known]) if known else np.zeros(0, np.uint64))
    source = docs.select("doc_id", docs[text].alias("text"))
    counts = corpus_counts(source, vocabulary, BY_LETTER)
    for template in known:
        template.order(vocabulary, counts, threshold)
    wanted = [(label, words_of(phrase, BY_LETTER)) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, first = split_words(part["text"], BY_LETTER)
            end_of = np.repeat(first[1:], np.diff(first))
            places = []
            for i, (_, phrase) in enumerate(wanted):
                at = np.flatnonzero(words == phrase[0])
                at = at[at + len(phrase) <= end_of[at]]
                for j, word in enumerate(phrase[1:], 1):
                    at = at[words[at + j] == word]
                places += [(p, i) for p in at]
            at, kind = np.array(sorted(places), np.int64).reshape(-1, 2).T
            own = np.searchsorted(first, at, "right") - 1
            labels = np.array([label for label, _ in wanted], object)
            blocks = []
            found = vocabulary.find(words)
            for template in known:
                for t, k, score in zip(*template.match(*found, first)):
                    begin = int(k) * template.length
                    blocks.append((int(t), begin, min(begin + 2 * template.length, int(first[t + 1] - first[t])), template.label, float(score)))
            blocks.sort()
            t, begin, end, label, score = zip(*blocks) if blocks else [()] * 5
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(np.diff(first)),
                grouped(own, len(part), label=pa.array(labels[kind], pa.string()), word=at - first[own]),
                grouped(np.array(t, np.int64), len(part), label=pa.array(label, pa.string()), begin=pa.array(begin, pa.int64()),
                        end=pa.array(end, pa.int64()), score=pa.array(score, pa.float64()))],
                ["doc_id", "n_words", "phrases", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(source, scan, f"doc_id {kind}, n_words long, phrases array<struct<label:string,word:long>>, "
                                     "notices array<struct<label:string,begin:long,end:long,score:double>>")
