"""Removing long byte strings that a collection holds more than once.

Every string of ``width`` bytes contains a shorter window whose hash is
smallest. Equal strings have equal smallest windows, so grouping stretches of
text by that hash brings all occurrences of a string together without
comparing texts with each other. In each group the repeats are found on a
Burrows-Wheeler transform. Intervals of suffixes that start alike are
extended backwards, breadth first, which yields the common prefixes of neighbouring
suffixes by increasing length. The search stops at ``width``; suffixes that were not told
apart by then start with a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import SpanHashes, blocks
from tidewater.operators.joins import materialize
from tidewater.session import remove_tree, work_dir

WIDTH = 200
#: Bytes of the windows that stretches are grouped by.
ANCHOR = 32
#: Bytes that are sorted together; a larger group is sorted on its own.
CHUNK_BYTES = 1 << 20
#: Groups with more different stretches are split by the hash of every string instead.
LARGE_GROUP = 10_000

_BETWEEN, _END = 0xFE, 0xFF  # bytes that UTF-8 never uses


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(offsets: np.ndarray, data: np.ndarray, width: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Split all strings of ``width`` bytes into runs with the same smallest window.

    Returns the run's text, first start in it, number of starts, window hash,
    hash of all its bytes, and whether the window occurs in it more than once.
    """
    n = len(data) - width + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    long = np.diff(offsets) >= width
    inside = np.zeros(len(data) + 1, np.int8)
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - width + 1] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:n].astype(bool)
    hashes = SpanHashes(data)
    windows = hashes.windows(anchor)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    place = _smallest((windows & ~low) | np.arange(len(windows), dtype=np.uint64), width - anchor + 1) & low
    value = windows[place]
    edge = np.flatnonzero((value[1:] != value[:-1]) | (inside[1:] != inside[:-1])) + 1
    first, last = np.append(0, edge), np.append(edge, n) - 1
    first, last = first[inside[first]], last[inside[first]]
    text = np.searchsorted(offsets, first, "right") - 1
    return (text, first - offsets[text], last - first + 1, value[first].view(np.int64),
            hashes.of(first, last + width).view(np.int64), place[first] != place[last])


def _suffix_order(text: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """Suffixes in the order of their first ``width`` bytes; ``keys`` holds the first eight."""
    bits = len(text).bit_length()
    known, order = 8, np.argsort(keys)
    while known < width:
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.append(False, keys[order][1:] != keys[order][:-1]))
        grown = min(width, known * (64 // bits))
        keys = rank.copy()
        for start in dict.fromkeys([*range(known, grown - known, known), grown - known]):
            keys <<= np.uint64(bits)
            keys[:-start] |= rank[start:]
        known, order = grown, np.argsort(keys)
    return order


def repeated_starts(text: np.ndarray, width: int) -> np.ndarray:
    """Where strings of ``width`` bytes start that occur in ``text`` more than once.

    ``text`` ends with 255, which occurs nowhere else, and 254 stands between
    parts that strings must not cross; their answers there mean nothing.
    """
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    keys = padded[:n].copy()
    for i in range(1, 8):
        keys = (keys << np.uint64(8)) | padded[i:n + i]
    order = _suffix_order(text, keys, width)
    before = text[order - 1]  # the transform
    by_byte = np.argsort(before, kind="stable")
    to = np.empty(n, np.int32)
    to[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous, following = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]

    common = np.full(n + 1, -1, np.int16)  # with the suffix before; -1: not told apart yet
    common[[0, n]] = 0
    differ = keys[order[1:]] ^ keys[order[:-1]]
    short = np.flatnonzero(differ)
    common[short + 1] = sum((differ[short] < np.uint64(1 << (64 - 8 * i))).astype(np.int16) for i in range(1, 8))
    edges = np.flatnonzero(common >= 0)
    ending = np.flatnonzero(common[edges[1:]] == 7)
    low, high = edges[ending], edges[ending + 1]
    keep = high < n
    low, high = low[keep], high[keep]
    for length in range(8, width):
        if not len(low):
            break
        sizes = high - low
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(low - (ends - sizes), sizes)
        real = before[at] < _BETWEEN
        first = real & (previous[at] < np.repeat(low, sizes))
        last = real & (following[at] >= np.repeat(high, sizes))
        # Extended intervals don't overlap, so sorted ends belong to sorted starts.
        low, high = np.sort(to[at[first]]).astype(np.int64), np.sort(to[at[last]]).astype(np.int64) + 1
        new = common[high] < 0
        low, high = low[new], high[new]
        common[high] = length
    alike = np.flatnonzero(common < 0)
    repeated = np.zeros(n, bool)
    repeated[order[alike]] = repeated[order[alike - 1]] = True
    return repeated


def _runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _search(parts: DataFrame, width: int) -> DataFrame:
    """``anchor, part, low, high``: runs of repeated starts in every part, found among the parts of its group."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        anchors, parts, copies, texts = zip(*rows)
        text = np.frombuffer(bytes([_BETWEEN]).join(texts) + bytes([_END]), np.uint8)
        repeated, at, found = repeated_starts(text, width), 0, []
        for row, part in enumerate(texts):
            starts = repeated[at:at + len(part) - width + 1]
            low, high = _runs_of(starts if copies[row] == 1 else np.ones_like(starts))
            found.append((np.full(len(low), row), low, high))
            at += len(part) + 1
        row, low, high = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(np.array(anchors)[row]), pa.array(np.array(parts)[row]),
                                           pa.array(low), pa.array(high)], ["anchor", "part", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "part", "copies", "bytes"))):
                if held and row[:2] == held[-1][:2]:
                    continue  # fetched from several copies of a text
                if size >= CHUNK_BYTES and row[0] != held[-1][0]:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield search(held)

    grouped = parts.repartition("anchor").sortWithinPartitions("anchor", "part")
    return grouped.mapInArrow(run, "anchor bigint, part bigint, low bigint, high bigint")


def _count_strings(parts: DataFrame, width: int) -> DataFrame:
    """As ``_search`` for groups too large for one task: every string is counted by its hash."""
    hashes = F.expr(f"transform(sequence(0, octet_length(bytes) - {width}), "
                    f"i -> xxhash64(substring(bytes, i + 1, {width})))")
    strings = parts.dropDuplicates(["anchor", "part"]).select("anchor", "part", "copies", F.posexplode(hashes))
    often = strings.groupBy("anchor", "col").agg(F.sum("copies").alias("n")).where("n > 1")
    return strings.join(often, ["anchor", "col"]).select(
        "anchor", "part", F.col("pos").cast("bigint").alias("low"), (F.col("pos") + 1).cast("bigint").alias("high"))


def _fetch(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``anchor, part, copies, bytes`` for parts given by the text, place and length of one occurrence."""
    of_text = wanted.groupBy("at.id", "at.size").agg(
        F.collect_list(F.struct("anchor", "part", "copies", "at.start", "at.starts")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for text, parts, *key in zip(batch["text"].cast(pa.binary()), batch["parts"].to_pylist(),
                                         batch["id"].to_pylist(), batch["size"].to_pylist()):
                if key != before:  # copies of a text come one after another
                    text = text.as_py()
                    rows += [(p["anchor"], p["part"], p["copies"], text[p["start"]:p["start"] + p["starts"] + width - 1])
                             for p in parts]
                before = key
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["anchor", "part", "copies", "bytes"])

    return texts.join(of_text, ["id", "size"]).mapInArrow(cut, "anchor bigint, part bigint, copies bigint, bytes binary")


def _repeats(texts: DataFrame, width: int, anchor: int, large_group: int) -> DataFrame:
    """``id, size, spans``: the repeated spans of every text that has any; texts are known by hash and size."""
    spark = texts.sparkSession
    names = ["start", "starts", "anchor", "part", "inner"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in blocks(batch["text"]):
                text, *found = stretches(offsets, data, width, anchor)
                if len(text):
                    at = pa.array(row + text)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(at), batch["size"].take(at), *(pa.array(f) for f in found[:-1]),
                         pa.array(found[-1].astype(bool))], ["id", "size", *names])

    path = work_dir(spark, "stretches")
    texts.mapInArrow(split, "id bigint, size bigint, start bigint, starts bigint, anchor bigint, part bigint, "
                            "inner boolean").write.parquet(path)
    runs = spark.read.parquet(path)
    groups = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("part").alias("a"), F.max("part").alias("b"),
                                        F.max("inner").alias("inner"))
    groups = groups.where("n > 1 or inner").select("anchor", F.expr("a != b or inner").alias("mixed"))
    shared = materialize(runs.drop("inner").join(groups, "anchor")
                         .groupBy("id", "size", "start", "starts", "anchor", "part", "mixed")
                         .agg(F.count("*").alias("copies")))
    remove_tree(spark, path)  # written above and read for the last time

    at = F.struct("id", "size", "start", "starts")
    wanted = materialize(shared.where("mixed").groupBy("anchor", "part").agg(
        F.sum("copies").alias("copies"), F.min(at).alias("at")))
    large = materialize(wanted.groupBy("anchor").count().where(F.col("count") > large_group).select("anchor"))
    if large.isEmpty():
        found = _search(_fetch(texts, wanted, width), width)
    else:
        found = _search(_fetch(texts, wanted.join(large, "anchor", "left_anti"), width), width).union(
            _count_strings(_fetch(texts, wanted.join(large, "anchor", "left_semi"), width), width))
    span = lambda low, high: F.struct((F.col("start") + low).alias("low"), (F.col("start") + high - 1 + width).alias("high"))
    spans = shared.where("not mixed").select("id", "size", span(F.lit(0), F.col("starts")).alias("span")).union(
        shared.where("mixed").join(found, ["anchor", "part"]).select("id", "size", span(F.col("low"), F.col("high"))))
    return spans.groupBy("id", "size").agg(F.collect_list("span").alias("spans"))  # one text's spans


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, and the number of bytes and runs removed."""
    if not spans:
        return text, 0, 0
    depth = np.zeros(len(text) + 1, np.int32)
    np.add.at(depth, [s["low"] for s in spans], 1)
    np.add.at(depth, [s["high"] for s in spans], -1)
    gone = np.cumsum(depth[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), len(_runs_of(gone)[0])


def _with_spans(docs: DataFrame, text: str, width: int, anchor: int, large_group: int) -> DataFrame:
    source = docs.select(*(F.col(c) for c in docs.columns), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    known = [F.xxhash64("_text").alias("id"), F.octet_length("_text").cast("bigint").alias("size")]
    repeats = _repeats(source.select(F.col("_text").alias("text"), *known), width, anchor, large_group)
    repeats = repeats.select(F.col("id").alias("_id"), F.col("size").alias("_size"), F.col("spans").alias("_spans"))
    return source.join(repeats, (F.xxhash64("_text") == F.col("_id")) & (F.octet_length("_text") == F.col("_size")),
                       "left").drop("_id", "_size")


def _rewrite(docs: DataFrame, schema: str | object, finish: Callable) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [_cut(t.as_py(), s) for t, s in zip(batch["_text"].cast(pa.binary()), batch["_spans"].to_pylist())]
            yield finish(batch, cuts)

    return docs.mapInArrow(run, schema)


def repeat_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, width: int = WIDTH,
                  anchor: int = ANCHOR, large_group: int = LARGE_GROUP) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes left of every text.

    A byte goes if it lies in a string of ``width`` bytes that also starts
    anywhere else in the collection, the same text included. Strings are judged
    on the input and never cross texts. NULL reads as empty; of repeated rows
    every copy loses its text from ``width`` bytes on.
    """
    marked = _with_spans(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                         width, anchor, large_group).drop("text")
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def finish(batch: pa.RecordBatch, cuts: list[tuple]) -> pa.RecordBatch:
        kept, removed, spans = zip(*cuts) if cuts else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names)

    return _rewrite(marked, f"doc_id {marked.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, "
                            "n_removed bigint, n_spans bigint, kept binary", finish)


def remove_repeats(docs: DataFrame, text: str = "text", *, width: int = WIDTH, anchor: int = ANCHOR,
                   large_group: int = LARGE_GROUP) -> DataFrame:
    """``docs`` with what ``repeat_report`` keeps as their text; NULL texts become empty.

    A character that is cut in two goes as a whole. All other columns stay as they are.
    """
    place = docs.columns.index(text)
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # so none meets a column of the work
    names = plain.columns

    def finish(batch: pa.RecordBatch, cuts: list[tuple]) -> pa.RecordBatch:
        columns = batch.columns[:-2]
        columns[place] = pa.array([k.decode("utf-8", "ignore") for k, _, _ in cuts], pa.string())
        return pa.RecordBatch.from_arrays(columns, names)

    return _rewrite(_with_spans(plain, names[place], width, anchor, large_group), plain.schema, finish).toDF(*docs.columns)
