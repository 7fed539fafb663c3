"""Licence notices in documents: fixed phrases and near-complete template passages.

Templates are matched by an exact set-similarity join between two collections:
the template passages, and every block of ``BLOCK_WORDS`` words of every text
(blocks overlap by half, so a passage that fits half a block lies whole in one).
A block matches if it holds at least ``CONTAINMENT`` of a template's distinct
words. Words are ordered from rare to common over the whole collection. A block
that matches must share a word with the template's prefix, its few rarest
words. The place of the first shared word and the block's length bound the
overlap still possible, and only what passes is counted out.

Some templates hold all words of another one ("cc by sa 4 0" and "cc by 4 0").
Where both match, the smaller one counts only if it also stands outside the larger.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import SpanHashes, blocks, runs

CONTAINMENT = 0.9
BLOCK_WORDS = 64

#: Phrases that name a licence wherever their words stand together, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Characteristic passages of common licences and notices, and their labels.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this work is licensed under the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

_KINDS = np.ones(256, np.uint8)
_KINDS[[b for b in range(128) if not (chr(b).isdigit() or chr(b).islower())]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of a block of texts, known by their place in ``vocabulary`` or -1."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray):
        data = _LOWER[data]
        starts, ends = runs(_KINDS[data], offsets)
        self.first = np.searchsorted(starts, offsets)  # of every text, and the end
        hashes = SpanHashes(data).of(starts, ends)
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        self.ids = np.where(vocabulary[place] == hashes, place, -1)


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends = runs((data != 32).astype(np.uint8), np.array([0, len(data)]))
    return SpanHashes(data).of(starts, ends)


def stands_alone(found: list[tuple[int, int]], small: list[int], least: int,
                 larger: list[tuple[list[int], int]]) -> bool:
    """Whether a template stands somewhere without being part of a ``larger`` one.

    ``found`` has the places and words in a text, ``small`` a template's words in
    order and ``least`` how many different ones must be there; so do ``larger``.
    """
    places = [place for place, _ in found]

    def is_part(first: int, last: int) -> bool:
        inside = {word for _, word in found[bisect_left(places, first):bisect_right(places, last)]}
        return any(len(inside.intersection(words)) >= n for words, n in larger)

    # Words that the larger templates have before and after the small one.
    before = max(min(words.index(w) for w in small) for words, _ in larger)
    after = max(min(words[::-1].index(w) for w in small) for words, _ in larger)
    rest, starts = dict(found), [None] * len(small)
    for last, word in found:  # the shortest stretches with all words in order
        for i in reversed(range(len(small))):
            if small[i] == word:
                starts[i] = starts[i - 1] if i else last
        first = starts[-1]
        if first is not None:
            starts = [None] * len(small)
            if last - first < BLOCK_WORDS:
                if not is_part(first - before, last + after):
                    return True
                for place in range(first - before, last + after + 1):
                    rest.pop(place, None)
    latest: dict[int, int] = {}
    for last, word in rest.items():  # what is left, in any order
        latest[word] = last
        near = sorted(latest[w] for w in set(small) if last - latest.get(w, -BLOCK_WORDS) < BLOCK_WORDS)
        if word in small and len(near) >= least and not is_part(near[-least], last):
            return True
    return False


class _Index:
    """Templates with their words from rare to common, and the prefixes that blocks are looked up by."""

    def __init__(self, words: list[str], counts: dict[str, int], templates: dict[str, str], containment: float):
        self.words = words
        rank = {w: i for i, w in enumerate(sorted(words, key=lambda w: (counts.get(w, 0), w)))}
        self.rank = np.array([rank[w] for w in words])
        self.prefixes: dict[int, list[tuple[int, int]]] = {}
        self.templates, self.in_order = [], []
        for text, label in templates.items():
            ordered = sorted({rank[w] for w in text.split()})
            least = ceil(containment * len(ordered) - 1e-9)
            for place, word in enumerate(ordered[:len(ordered) - least + 1]):
                self.prefixes.setdefault(word, []).append((len(self.templates), place))
            self.templates.append((frozenset(ordered), len(ordered), least, label))
            self.in_order.append([rank[w] for w in text.split()])
        self.larger = [[i for i, other in enumerate(self.templates) if words < other[0]]
                       for words, *_ in self.templates]
        self.is_prefix = np.array([r in self.prefixes for r in self.rank] + [False])  # the last is for unknown words

    def matches(self, block: list[int]) -> dict[int, float]:
        """The templates that a block's distinct known words match, with their containment."""
        block, tried, found = sorted(block), set(), {}
        for at, word in enumerate(block):
            for template, place in self.prefixes.get(word, ()):
                if template in tried:
                    continue
                tried.add(template)
                words, size, least, _ = self.templates[template]
                if len(block) < least or 1 + min(size - place - 1, len(block) - at - 1) < least:
                    continue
                shared = len(words.intersection(block))
                if shared >= least:
                    found[template] = shared / size
        return found

    def alone(self, template: int, ids: np.ndarray) -> bool:
        """Whether a template stands in a text without being part of a larger one."""
        larger = [(self.in_order[i], self.templates[i][2]) for i in self.larger[template]]
        words = np.where(ids >= 0, self.rank[ids], -1)
        places = np.flatnonzero(np.isin(words, [w for other, _ in larger for w in other]))
        return stands_alone(list(zip(places.tolist(), words[places].tolist())), self.in_order[template],
                            self.templates[template][2], larger)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Where texts name licences and which ones, one row for each row of ``docs``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of
    places of the ``phrases`` and their first and last start; ``base_labels``
    and ``labels`` (with those of ``templates``), distinct, sorted and joined by commas;
    ``score``, 1 for a phrase, else the best template's containment. A-Z count as
    a-z. NULL and empty texts have no words, no labels and score 0.
    """
    words = sorted({w for t in [*phrases, *templates] for w in t.split()})
    hashes = _hashes(words)
    order = np.argsort(hashes)
    vocabulary, words = hashes[order], [words[i] for i in order]
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for _, offsets, data in blocks(batch["text"]):
                total += np.bincount(_Words(data, offsets, vocabulary).ids + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(total[1:])], ["word", "n"])

    # One row for each template word: bounded by the templates.
    counts = texts.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect()
    index = _Index(words, dict(map(tuple, counts)), templates, containment)
    by_word = {w: i for i, w in enumerate(words)}
    sought = [([by_word[w] for w in phrase.split()], label) for phrase, label in phrases.items()]

    def row(ids: np.ndarray) -> tuple:
        known = np.flatnonzero(ids >= 0)
        places, labels = [], set()
        for phrase, label in sought:
            at = known[ids[known] == phrase[0]]
            at = at[at + len(phrase) <= len(ids)]
            for i, word in enumerate(phrase):
                at = at[ids[at + i] == word]
            places += at.tolist()
            labels |= {label} if len(at) else set()
        found, best, alone = set(labels), float(bool(labels)), {}
        half = BLOCK_WORDS // 2
        halves = np.unique(known[index.is_prefix[ids[known]]] // half)
        for start in np.unique(np.concatenate([halves, halves - 1])):
            inside = ids[max(0, start * half):(start + 2) * half]
            matches = index.matches(np.unique(index.rank[inside[inside >= 0]]).tolist())
            for template, share in matches.items():
                if not matches.keys().isdisjoint(index.larger[template]):
                    if template not in alone:
                        alone[template] = index.alone(template, ids)
                    if not alone[template]:
                        continue
                found.add(index.templates[template][3])
                best = max(best, share)
        return (len(ids), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(labels)), ",".join(sorted(found)), best)

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, offsets, data in blocks(batch["text"]):
                found = _Words(data, offsets, vocabulary)
                rows += [row(found.ids[a:b]) for a, b in zip(found.first, found.first[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))], ["doc_id", *names])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, "
                                  "last_word bigint, base_labels string, labels string, score double")
