"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint holds the majority bits of a text's shingle hashes. Two
fingerprints that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` of their eight bytes, place by place. An inverted index lists
fingerprints under the bytes they hold at four of the places. Pairs that meet in a list are
tallied over all eight places, kept if they reach the guaranteed minimum, and
then checked bit by bit. Four places out of eight are chosen so that any two
differing bytes leave one choice untouched, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import components
from tidewater.operators.joins import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
#: A list longer than this is split by two more bytes, which leaves at most 65,536 fingerprints together.
LONG_LIST = 1_000
_ROWS_AT_ONCE = 200_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The 8 bytes of a text's fingerprint, highest bit first; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    if len(words) < shingle_words:
        return xxhash.xxh64_digest(joined, 42)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[shingle_words - 1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(bits)).tobytes()


def with_fingerprints(rows: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                      keep: list[str] | None = None, name: str = "fingerprint") -> DataFrame:
    """The columns ``keep`` (default: all) and ``name``, the fingerprint as a signed 64-bit number."""
    keep = [c for c in (rows.columns if keep is None else keep) if c != name]
    source = rows.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1]), f"`{name}` bigint"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join(fingerprint(t.as_py(), shingle_words) for t in batch.column(len(keep)).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.frombuffer(prints, ">i8").astype(np.int64))], [*keep, name])

    return source.mapInArrow(run, schema)


def as_hex(name: str) -> Column:
    return F.lower(F.lpad(F.hex(name), 16, "0"))


class _Forest:
    """Keeps a few links that connect what all links seen so far connect."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def _join_close(forest: _Forest, keys: np.ndarray, prints: np.ndarray, rows: np.ndarray, max_bits: int) -> None:
    """Tally the shared bytes of all pairs under one key and join those that are close. Keys are sorted."""
    step, at = 1, np.arange(len(keys))
    while True:
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            return
        differ = prints[at] ^ prints[at + step]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        kept = np.flatnonzero(shared >= 8 - max_bits)
        kept = kept[np.bitwise_count(differ[kept].view(np.uint64)) <= max_bits]
        forest.join(rows[at[kept]], rows[at[kept] + step])
        step += 1


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints that share a list, at most one for each row."""
    forest, rows = _Forest(len(keys)), np.arange(len(keys))
    lengths = np.diff(np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)))
    long = np.repeat(lengths > LONG_LIST, lengths)
    _join_close(forest, keys[~long], prints[~long], rows[~long], max_bits)
    if long.any():
        keys, prints, rows = keys[long], prints[long], rows[long]
        places = prints.view(np.uint8).reshape(-1, 8)
        for pair in combinations(range(8), 2):  # six bytes alike: pairs of free places cover what the list leaves open
            rest = places[:, [i for i in range(8) if i not in pair]].astype(np.uint64)
            finer = (rest << np.arange(0, 48, 8, dtype=np.uint64)).sum(1, dtype=np.uint64)
            order = np.lexsort((finer, keys))
            new = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(finer[order]) != 0))
            _join_close(forest, np.cumsum(new), prints[order], rows[order], max_bits)
    linked = np.flatnonzero(forest.root != np.arange(len(forest.root)))
    return linked, forest.root[linked]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` connecting all fingerprints of ``prints(fingerprint)`` within ``max_bits`` (at most 2) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("four places out of eight cover at most 2 differing bits")
    piece = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = [F.lit(n << 32) + F.shiftleft(piece[i], 16) + piece[j] for n, (i, j) in enumerate(combinations(range(4), 2))]
    lists = (prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
             .repartition("key").sortWithinPartitions("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def found(keys, prints):
            a, b = _links(keys, prints, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in (batch["key"], batch["fingerprint"])])
            size += len(batch)
            if size >= _ROWS_AT_ONCE:
                keys, values = map(np.concatenate, zip(*held))
                whole = int(np.searchsorted(keys, keys[-1]))  # the last list may go on in the next batch
                if whole:
                    yield found(keys[:whole], values[:whole])
                held, size = [[keys[whole:], values[whole:]]], 0
        if held:
            yield found(*map(np.concatenate, zip(*held)))

    return lists.mapInArrow(run, "a bigint, b bigint")


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, best`` of ``rows(fingerprint, first)``: the smallest ``first`` in the fingerprint's component."""
    alike = materialize(rows.groupBy("fingerprint").agg(F.min("first").alias("first")))
    named = alike.join(components(close_links(alike, max_bits)), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = materialize(named)
    return named.join(named.groupBy("component").agg(F.min("first").alias("best")), "component").select(
        "fingerprint", "best")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest id that close links reach.

    One row comes back for each row of ``docs``. NULL and empty texts have
    fingerprint zero and link like others. A NULL id names no component unless
    the whole component has none.
    """
    prints = materialize(with_fingerprints(docs, text, shingle_words, [doc_id]))
    first = F.struct(F.col(doc_id).isNull(), F.col(doc_id).alias("id"))
    groups = _groups(prints.select("fingerprint", first.alias("first")), max_bits)
    return prints.join(groups, "fingerprint").select(
        doc_id, as_hex("fingerprint").alias("fingerprint"), F.col("best.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of every near-duplicate group: that of the smallest id (NULL last). Its columns stay as they are."""
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}  # so none meets a column of the work
    doc_id = names[doc_id]
    prints = materialize(with_fingerprints(docs.toDF(*names.values()), names[text], shingle_words, name="_print")
                         .withColumn("_row", F.monotonically_increasing_id()))  # written, so it stays as it is
    first = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col("_row").alias("row"))
    groups = _groups(prints.select(F.col("_print").alias("fingerprint"), first.alias("first")), max_bits)
    kept = groups.select(F.col("best.row").alias("_row")).distinct()
    return prints.join(kept, "_row").select(*(F.col(plain).alias(name) for name, plain in names.items()))
