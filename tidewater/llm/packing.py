"""Packing documents into training sequences of equal length.

A document becomes token ids with an end mark. Whole windows are cut off first.
What is left of each document, its tail, is shared out with that of many others:
multiway differencing (Karmarkar and Karp) starts with one partial partition for
each tail and merges the two least even ones, the fullest window of one on the
emptiest of the other, until a single partition of near-equal windows is left.
There are as many windows as their capacity asks for. Windows that are still
over it by a few ids pass their last ones on to windows with room, so padding
stays below one window for each block of tails.

Tails are packed within the Spark partition that reads them. Nothing is
shuffled, and a retried task makes the same sequences again.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.arrays import free_name
from tidewater.llm.byte_level import byte_values

WINDOW = 2048
END = 1
#: Tails that are packed together, and ids held for them.
TAILS_AT_ONCE = 2_048
IDS_AT_ONCE = 8_000_000
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
ADDED = {"start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
         "sequence_id": pa.int64(), "offset": pa.int64()}


#: A word that ends in a letter or number, and ASCII punctuation after it that always starts a new token.
_PUNCTUATED = re.compile(r"(.*[^\W_])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)
#: Lower-case Latin letters: the tokenizer neither changes nor splits such a word before it looks for tokens.
_PLAIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit numbers.

    White space ends every token and case doesn't count, so a text's ids are
    those of its words in lower case. Texts repeat words, and only new ones go
    through the tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._tokens = self._tokenizer.model.tokenize
        self._characters = {byte: character for character, byte in byte_values().items()}

    def of(self, text: bytes) -> bytes:
        words = text.lower().split()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if new := {w for w in words if w not in self}:
            self._learn(new)
        return b"".join(map(self.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            split = _PUNCTUATED.fullmatch(word.decode())
            parts[word] = [p.encode() for p in split.groups()] if split else [word]
        new = {p for found in parts.values() for p in found if p not in self}
        plain = [p for p in new if _PLAIN.fullmatch(p.decode())]
        for part in plain:
            found = self._tokens(part.decode("latin-1").translate(self._characters))
            self[part] = b"".join([t.id.to_bytes(4, "little") for t in found])
        new = list(new.difference(plain))
        for part, found in zip(new, self._tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            self[part] = np.array(found.ids, "<u4").tobytes()
        for word, found in parts.items():
            if len(found) > 1:
                self[word] = b"".join(map(self.__getitem__, found))


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """A worker process keeps its words from task to task."""
    return WordIds(tokenizer)


def difference(sizes: np.ndarray, n: int) -> np.ndarray:
    """The window, of ``n``, for each of ``sizes``, so that the windows' sums are nearly equal."""
    above = np.arange(len(sizes))  # another item in the same window; roots point to themselves
    parts = []
    for item, size in enumerate(sizes.tolist()):
        sums, first = np.zeros(n, np.int64), np.full(n, -1)
        sums[0], first[0] = size, item
        parts.append((-size if n > 1 else 0, item, sums, first))  # sums run from the fullest window to the emptiest
    heapq.heapify(parts)
    made = len(parts)
    while len(parts) > 1:
        _, _, sums, first = heapq.heappop(parts)
        _, _, other, theirs = heapq.heappop(parts)
        sums, theirs = sums + other[::-1], theirs[::-1]
        both = (first >= 0) & (theirs >= 0)
        above[theirs[both]] = first[both]
        order = np.argsort(-sums, kind="stable")
        sums, first = sums[order], np.where(first >= 0, first, theirs)[order]
        heapq.heappush(parts, (int(sums[-1] - sums[0]), made, sums, first))
        made += 1
    while (above != above[above]).any():
        above = above[above]
    window = np.zeros(len(sizes), np.int64)
    first = parts[0][3]
    window[first[first >= 0]] = np.flatnonzero(first >= 0)
    return window[above]


def fill(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """``item, start, length, window`` of the pieces that put all items into windows of at most ``capacity``."""
    if not len(sizes):
        return []
    n = -(-int(sizes.sum()) // capacity)
    window = difference(sizes, n)
    over = np.bincount(window, sizes, n).astype(np.int64) - capacity
    pieces, spare = [], []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, w = int(sizes[item]), int(window[item])
        cut = min(size, max(0, int(over[w])))
        over[w] -= cut
        if cut:
            spare.append((item, size - cut, cut))
        if size > cut:
            pieces.append((item, 0, size - cut, w))
    for w in np.flatnonzero(over < 0).tolist():
        while over[w] < 0 and spare:
            item, start, size = spare.pop()
            used = min(size, -int(over[w]))
            pieces.append((item, start, used, w))
            over[w] += used
            if used < size:
                spare.append((item, start + used, size - used))
    return pieces


class _Block:
    """Documents held until their tails are packed."""

    def __init__(self):
        self.rows: list[pa.RecordBatch] = []
        self.ids: list[bytes] = []
        self.n_ids = 0

    def packed(self, window: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
        """The pieces of all documents, and the number of sequences they fill."""
        found = []  # document, start, length, sequence
        sizes = np.array([len(i) // 4 for i in self.ids])
        whole = sizes // window
        n = int(whole.sum())
        doc = np.repeat(np.arange(len(sizes)), whole)
        nth = np.arange(n) - np.repeat(np.cumsum(whole) - whole, whole)
        found = list(zip(doc.tolist(), (nth * window).tolist(), [window] * n, range(n)))
        tails = np.flatnonzero(sizes % window)
        for item, start, length, w in fill(sizes[tails] % window, window):
            at = int(tails[item])
            found.append((at, int(whole[at]) * window + start, length, n + w))
        found.sort(key=lambda piece: (piece[3], piece[0], piece[1]))
        doc, start, length, sequence = (np.array(c, np.int64) for c in zip(*found))
        ends = np.cumsum(length)
        new = np.append(True, sequence[1:] != sequence[:-1])
        offset = ends - length - np.repeat((ends - length)[new], np.diff(np.append(np.flatnonzero(new), len(new))))
        ids = [self.ids[d][4 * s:4 * (s + size)] for d, s, size, _ in found]
        rows = pa.Table.from_batches(self.rows).take(pa.array(doc)).combine_chunks()
        kept = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in rows.columns]
        columns = [start, length, pa.array(ids, pa.binary()), sizes[doc], first_sequence + sequence, offset]
        return pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns)], [*rows.column_names, *ADDED]), int(sequence[-1]) + 1


def pack(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None, *,
         window: int = WINDOW, end: int = END, tails_at_once: int = TAILS_AT_ONCE) -> DataFrame:
    """The pieces of all documents, and the sequences of at most ``window`` ids that they lie in.

    ``tokenizer`` is a tokenizer file whose tokens don't reach over white space.
    Every row gives its ids, then ``end``; a NULL or empty text gives ``end``
    alone, and repeated rows are packed each. With the columns ``keep`` (default:
    all; those named like an added one are left out) come ``start`` and
    ``length`` of the piece in its document, its ``ids`` as little-endian 32-bit numbers,
    the document's ``doc_tokens``, and ``sequence_id`` and ``offset``: where the
    piece lies. Each id lies in exactly one piece, and sequences have no holes.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ADDED]
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())  # a vocabulary: bounded
    source = docs.select(F.col(text).alias(free_name(docs.columns)), *keep)
    types = {pa.int64(): "bigint", pa.binary(): "binary"}
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[1:]),
                        *(f"`{name}` {types[type_]}" for name, type_ in ADDED.items())])
    mark = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(shared.value).of
        sequences = TaskContext.get().partitionId() << 33
        block = _Block()
        for batch in batches:
            taken = 0
            for row, value in enumerate(batch.column(0).cast(pa.binary()), 1):
                block.ids.append(ids_of(value.as_py() or b"") + mark)
                block.n_ids += len(block.ids[-1]) // 4
                if len(block.ids) >= tails_at_once or block.n_ids >= IDS_AT_ONCE or row == len(batch):
                    block.rows.append(batch.slice(taken, row - taken).select(range(1, batch.num_columns)))
                    taken = row
                if len(block.ids) >= tails_at_once or block.n_ids >= IDS_AT_ONCE:
                    packed, n = block.packed(window, sequences)
                    yield packed
                    sequences += n
                    block = _Block()
        if block.ids:
            yield block.packed(window, sequences)[0]

    return source.mapInArrow(run, schema)
