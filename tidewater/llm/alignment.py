"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Tokens of a byte-level tokenizer (A) and a SentencePiece model (B) are laid over
the same bytes. Wherever a token of each ends at the same byte, a group ends and
the two are linked. The decoded bytes of the tokens tell where each ends, also
where tokens share a character or fall back to bytes.

No token of either reaches over a single space between words, so a text is
aligned word by word. Each task remembers the words it has seen and aligns the
new ones of many texts together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm.arrays import blocks, free_name
from tidewater.llm.byte_level import byte_values
from tidewater.operators.joins import attach_summary, materialize

#: Words whose alignment a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "\u2581"
ADDED = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "groups": "string",
         "links": "array<struct<a:int,b:int,n:bigint>>"}


class Words(NamedTuple):
    """The words of some texts, one after the other: the text of each, and its numbers in an ``Aligner``."""

    text: np.ndarray
    number: np.ndarray


def joined_ids(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All token ids in a row, and how many each word has."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), sizes


def whole_words(words: list[bytes], ids: np.ndarray, sizes: np.ndarray, tokens: list[bytes]) -> np.ndarray:
    """Whether the tokens of each word have its bytes."""
    ends, parts = np.cumsum(sizes).tolist(), list(map(tokens.__getitem__, ids.tolist()))
    return np.array([b"".join(parts[end - n:end]) == word for word, end, n in zip(words, ends, sizes.tolist())], bool)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Aligner:
    """Alignments of words, each made once: numbers of tokens, groups as text, and links as ``a * len(B) + b``."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_proto=pieces)
        values, entries = byte_values(), self._a.get_vocab()
        self._a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in self._a.get_vocab(with_added_tokens=False).items():
            if values.keys() >= set(entry):
                self._a_bytes[i] = bytes(map(values.get, entry))
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE, " ").encode()
                         for i in range(self._b.vocab_size()) for p in [self._b.id_to_piece(i)]]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self._a_bytes, self._b_bytes))
        self._ids = list(map(str, range(max(len(self._a_bytes), len(self._b_bytes)))))
        self._forget()

    def _forget(self) -> None:
        """Keep only number 0, which stands for every word that one of the tokenizers changes."""
        self._numbers, self._groups = {}, [""]
        self._counts, self._links = np.zeros((1, 3), np.int64), np.zeros(0, np.int64)  # tokens of A and B, links

    def _learn(self, words: list[str]) -> None:
        whole = [b" " + word.encode() for word in words]
        a, a_sizes = joined_ids([e.ids for e in self._a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)])
        b, b_sizes = joined_ids(self._b.encode(words, num_threads=1))
        kept = whole_words(whole, a, a_sizes, self._a_bytes) & whole_words(whole, b, b_sizes, self._b_bytes)
        a, b, a_sizes, b_sizes = a[np.repeat(kept, a_sizes)], b[np.repeat(kept, b_sizes)], a_sizes[kept], b_sizes[kept]
        self._numbers.update(zip(words, np.where(kept, np.cumsum(kept) + len(self._groups) - 1, 0).tolist()))
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        # The tokens of a group stand together, those of A first; each is followed by the sign that comes after it.
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
        signs = np.full(len(a) + len(b), ",", object)
        tokens = np.zeros(len(signs), np.int64)
        a_at, b_at = np.arange(len(a)) + np.append(0, b_last + 1)[a_group], np.arange(len(b)) + a_last[b_group] + 1
        tokens[a_at], tokens[b_at] = a, b
        signs[a_at[a_last]], signs[b_at[b_last]] = "|", ";"
        text = [part for pair in zip(map(self._ids.__getitem__, tokens.tolist()), signs.tolist()) for part in pair]
        ends = np.cumsum(a_sizes + b_sizes) * 2
        self._groups += ["".join(text[start:end - 1]) for start, end in zip([0, *ends.tolist()], ends.tolist())]
        n_links = np.diff(np.searchsorted(a_last, np.cumsum(a_sizes)), prepend=0)
        self._counts = np.concatenate([self._counts, np.stack([a_sizes, b_sizes, n_links], 1)])
        self._links = np.concatenate([self._links, a[a_last] * len(self._b_bytes) + b[b_last]])

    def words_of(self, texts: list[str | None]) -> Words:
        """The aligned words of the texts; none of a text that a tokenizer changes."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        words = [_BETWEEN_WORDS.split(text) if text else [] for text in texts]
        if new := list(dict.fromkeys(w for w in chain.from_iterable(words) if w not in self._numbers)):
            self._learn(new)
        text = np.repeat(np.arange(len(texts)), list(map(len, words)))
        number = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(words)), np.int64, len(text))
        kept = ~np.isin(text, text[number == 0])
        return Words(text[kept], number[kept])

    def counts(self, words: Words, n_texts: int) -> list[np.ndarray]:
        """For each text its tokens of A, those of B, and its groups."""
        found = np.zeros((n_texts, 3), np.int64)
        np.add.at(found, words.text, self._counts[words.number])
        return list(found.T)

    def groups(self, words: Words, n_texts: int) -> list[str]:
        found = list(map(self._groups.__getitem__, words.number.tolist()))
        ends = np.searchsorted(words.text, np.arange(n_texts), side="right").tolist()
        return [";".join(found[start:end]) for start, end in zip([0, *ends], ends)]

    def links(self, words: Words, n_texts: int) -> pa.ListArray:
        """For each text the pairs of tokens that end together, with how often they do."""
        sizes = self._counts[:, 2]
        starts, n = (np.cumsum(sizes) - sizes)[words.number], sizes[words.number]
        pairs = len(self._a_bytes) * len(self._b_bytes)
        found, times = np.unique(np.repeat(words.text, n) * pairs + self._links[ranges(starts, n)], return_counts=True)
        text, pair = np.divmod(found, pairs)
        a, b = np.divmod(pair, len(self._b_bytes))
        links = pa.StructArray.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(times, pa.int64())],
                                           ["a", "b", "n"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)), pa.int32()), links)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """A worker process keeps its words from task to task."""
    return Aligner(byte_level, pieces)


def align(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The tokens of every text in both tokenizers, grouped where both end.

    ``byte_level`` and ``pieces`` are files of the two tokenizers. With the columns ``keep`` (default:
    all; those named like an added one are left out) come the number of tokens ``n_a`` and ``n_b``, ``n_groups``,
    the ``groups`` as text (``1,2|3;4|5``: ids of A and B in each), and ``links``, each pair
    of tokens that end together with how often it does. A NULL or empty text has no tokens,
    and neither has one that a tokenizer changes. Repeated rows are aligned each.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ADDED]
    files = Path(byte_level).read_text(), Path(pieces).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast(files)  # two vocabularies: bounded
    source = docs.select(F.col(text).alias(free_name(docs.columns)), *keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[1:]),
                        *(f"`{name}` {type_}" for name, type_ in ADDED.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*shared.value)
        for batch in batches:
            for first, offsets, _ in blocks(batch.column(0)):
                part = batch.slice(first, len(offsets) - 1)
                words = known.words_of(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *map(pa.array, known.counts(words, len(part))),
                     pa.array(known.groups(words, len(part)), pa.string()), known.links(words, len(part))], [*keep, *ADDED])

    return source.mapInArrow(run, schema)


def link_table(aligned: DataFrame) -> DataFrame:
    """``a, b, count, best``: how often each pair is linked in all texts, and whether no other A is linked more to that B."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    pairs = materialize(pairs, "links")
    most = pairs.groupBy("b").agg(F.max("count").alias("_most"))  # one row for each entry of B's vocabulary
    return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("_most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_best``, the links of a text that are best for their B token, and ``count_sum``, their counts.

    ``aligned`` is read several times, so it should be a stored table.
    """
    rows = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("links"))
    counted = attach_summary(links, link_table(rows), ["a", "b"], weight_col="count", salt_cols=["_row"])
    per_text = counted.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                           F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return rows.drop("links").join(per_text, "_row", "left").select(
        *(c for c in aligned.columns if c != "links"), zero("n_best"), zero("count_sum"))
