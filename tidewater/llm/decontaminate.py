"""Benchmark passages in training texts, found by spaced seeds.

A seed looks at some of ``SPAN`` consecutive words and ignores the others, so
it still hits where words were replaced. Several fixed masks ignore different
places. The hashes under every mask at every word of the training texts are
joined with those of the benchmark. Around each hit the passage is laid beside the text, and
of all stretches with few enough replaced words the one with the most equal words is measured.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm.arrays import SpanHashes, blocks, mix, runs

#: Word places that each seed compares (1) and ignores (0). Wherever the replaced words stand, one of them hits every
#: stretch within the limits below: up to 29 words by enumeration, and a longer one has a half within the limits.
MASKS = ("11101001101", "11010110011", "10110011011", "11111110000", "11000101111", "10011100111", "10101101011",
         "01110111010", "00101110111")
SPAN = len(MASKS[0])
#: A passage counts as found from so many equal words on, or all words of a shorter one.
MIN_WORDS = 12
#: Share of equal words in the measured stretch.
MIN_IDENTITY = Fraction(8, 10)
#: Benchmark words that are held by a task at once; more are searched block by block.
WORDS_PER_BLOCK = 1_000_000

_KINDS = np.ones(256, np.uint8)
_KINDS[[b for b in range(128) if not chr(b).isalnum()]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Punctuation, symbols and spaces beyond ASCII; there are none above these planes.
_SIGNS = frozenset(c for c in map(chr, range(128, 0x20000)) if unicodedata.category(c)[0] in "PSZ")


def _plain(text: bytes) -> bytes:
    """``text`` without differences of case in any script, and with spaces for ``_SIGNS``."""
    if text.isascii():
        return text.lower()
    text = text.decode(errors="replace").casefold()
    for sign in _SIGNS.intersection(text):
        text = text.replace(sign, " ")
    return text.encode()


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of every text and the end."""
    if len(data) and data.max() > 127:
        texts = [_plain(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
        offsets = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
    else:
        data = _LOWER[data]
    starts, ends = runs(_KINDS[data], offsets)
    return SpanHashes(data).of(starts, ends), np.searchsorted(starts, offsets)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash under ``mask`` at every word that has the mask's length left."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, len(mask), np.uint64)
    for place in (i for i, used in enumerate(mask) if used == "1"):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[place:place + n]
    return mix(total)


class _Passages:
    """Benchmark passages by their seeds."""

    def __init__(self, ids: list[int | None], texts: list[str | None], masks: tuple[str, ...],
                 shortest: int = 1):
        self.ids, self.words = [], []
        for item, text in zip(ids, texts):
            data = np.frombuffer((text or "").encode(), np.uint8)
            words, _ = _words(data, np.array([0, len(data)]))
            if len(words) >= max(1, shortest):
                self.ids.append(item)
                self.words.append(words)
        self.tables = []
        short = sorted({len(w) for w in self.words if len(w) < len(masks[0])})  # these must occur word for word
        for mask in [*masks, *("1" * n for n in short)]:
            owners = [i for i, w in enumerate(self.words)
                      if (len(w) == len(mask) if mask in ("1" * n for n in short) else len(w) >= len(masks[0]))]
            seeds = [_seeds(self.words[i], mask) for i in owners]
            item = np.repeat(owners, [len(s) for s in seeds]).astype(np.int64)
            place = np.concatenate([np.arange(len(s)) for s in seeds] or [np.empty(0, np.int64)])
            seeds = np.concatenate(seeds or [np.empty(0, np.uint64)])
            order = np.argsort(seeds, kind="stable")
            bits = np.zeros(1 << 22, bool)  # most texts stop here
            bits[seeds >> np.uint64(42)] = True
            self.tables.append((mask, seeds[order], item[order], place[order], bits))

    def hits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct rows ``text, passage, shift``: where a passage may lie over a text."""
        found = [np.empty((0, 3), np.int64)]
        for mask, seeds, item, place, bits in self.tables:
            here = _seeds(words, mask)
            at = np.flatnonzero(bits[here >> np.uint64(42)])
            low, high = (np.searchsorted(seeds, here[at], side) for side in ("left", "right"))
            times = high - low
            at, low, times = at[times > 0], low[times > 0], times[times > 0]
            entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at = np.repeat(at, times)
            text = np.searchsorted(first, at, "right") - 1
            whole = at + len(mask) <= first[text + 1]  # else the seed runs on into the next text
            found.append(np.stack([text, item[entry], at - place[entry]], 1)[whole])
        return np.unique(np.concatenate(found), axis=0)

    def overlap(self, words: np.ndarray, passage: int, shift: int) -> tuple[int, int, int] | None:
        """``start, length, equal`` of the passage laid over the text at ``shift``.

        Of all stretches that hold ``MIN_IDENTITY``, it is the one with the most equal words.
        """
        own = self.words[passage]
        low, high = max(0, -shift), min(len(own), len(words) - shift)
        equal = own[low:high] == words[shift + low:shift + high]
        least = min(MIN_WORDS, len(own))
        if np.count_nonzero(equal) < least:
            return None
        part, whole = MIN_IDENTITY.as_integer_ratio()
        # A stretch holds the share if the total at its end is not below the one at its start.
        total = np.concatenate([[0], np.cumsum(np.where(equal, whole - part, -part))])
        highest = np.maximum.accumulate(total[::-1])[::-1]  # from each place on
        ends = np.searchsorted(-highest, -total, "right") - 1  # the furthest for every start
        n_before = np.concatenate([[0], np.cumsum(equal)])
        counts = n_before[ends] - n_before
        best = int(counts.argmax())
        if counts[best] < least:
            return None
        places = best + np.flatnonzero(equal[best:ends[best]])
        return low + int(places[0]), int(places[-1] - places[0]) + 1, len(places)


def _blocks_of(benchmark: DataFrame, item_id: str, text: str, masks: tuple[str, ...],
               shortest: int) -> Iterator[_Passages]:
    """The benchmark in blocks of a bounded number of words."""
    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text"))
    n_words = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, ceil(n_words / 6 / WORDS_PER_BLOCK))
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        yield _Passages([r.id for r in rows], [r.text for r in rows], masks, shortest)


def _found(passages: _Passages, column: pa.Array) -> Iterator[tuple]:
    """``row, passage, word in text, word in passage, length, equal words`` for each passage's best place in a text."""
    for row, offsets, data in blocks(column):
        words, first = _words(data, offsets)
        best: dict[tuple[int, int], tuple] = {}
        for text, passage, at in passages.hits(words, first).tolist():
            shift = at - int(first[text])
            if stretch := passages.overlap(words[first[text]:first[text + 1]], passage, shift):
                start, length, equal = stretch
                key = (row + text, passage)
                best[key] = max(best.get(key, (0,)), (equal, -shift, start, length))
        for (text, passage), (equal, shift, start, length) in sorted(best.items()):
            yield text, passage, start - shift, start, length, equal


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                       item_id: str = "item_id", item_text: str = "text", masks: tuple[str, ...] = MASKS,
                       shortest: int = 1) -> DataFrame:
    """One row for each text and benchmark passage it holds, with the best place.

    ``doc_id, item_id, doc_word, item_word`` (the first words of the overlap,
    from 0), ``n_words``, ``n_equal`` and ``share``, the equal words' share of the passage. Case and
    punctuation don't count. Passages of fewer than ``SPAN`` words must occur word for word, and those of
    fewer than ``shortest`` take no part. NULL and empty texts hold nothing; repeated rows
    are reported each.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {benchmark.schema[item_id].dataType.simpleString()}, doc_word bigint, item_word bigint, "
              "n_words bigint, n_equal bigint, share double")

    item_type = to_arrow_type(benchmark.schema[item_id].dataType)

    def search(passages: _Passages) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(passages)  # at most WORDS_PER_BLOCK words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            for batch in batches:
                if found := list(_found(passages, batch["text"])):
                    row, item, *places, equal = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(row)), pa.array([passages.ids[i] for i in item], item_type),
                         *(pa.array(p, pa.int64()) for p in places), pa.array(equal, pa.int64()),
                         pa.array([e / len(passages.words[i]) for e, i in zip(equal, item)])],
                        ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal", "share"])

        return texts.mapInArrow(run, schema)

    return reduce(DataFrame.union, map(search, _blocks_of(benchmark, item_id, item_text, masks, shortest)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", *, item_id: str = "item_id",
                      item_text: str = "text", masks: tuple[str, ...] = MASKS, shortest: int = 1) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage of at least ``shortest`` words."""
    place = docs.columns.index(text)
    for passages in _blocks_of(benchmark, item_id, item_text, masks, shortest):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[found[0] for found in _found(shared.value, batch.column(place))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
