"""Token counts by greedy longest match, in time linear in the text.

A trie over the vocabulary is given failure links. Each node knows where to go
on when no child fits, and how many finished tokens that step pops. Counting a
word walks its bytes once and adds up popped counts; no token is ever built.
Words repeat, so every task remembers the counts of words it has seen.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file: on each line a token in base 64 and its number."""
    return [base64.b64decode(row.value.split()[0]) for row in spark.read.text(path).collect() if row.value.strip()]


class LongestMatch:
    """Counts the tokens that greedy longest-match tokenisation of a word gives."""

    def __init__(self, vocabulary: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        final = [False]
        for token in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:  # single bytes: any text has tokens
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    final.append(False)
                node = children[node][byte]
            final[node] = True
        fail, popped = [0] * len(children), [0] * len(children)
        level = [(0, byte, child) for byte, child in children[0].items()]
        while level:  # breadth first: a node's link needs those of shorter strings
            below = []
            for parent, byte, node in level:
                if final[node]:
                    popped[node] = 1
                else:
                    at, count = fail[parent], popped[parent]
                    while byte not in children[at]:
                        at, count = fail[at], count + popped[at]
                    fail[node], popped[node] = children[at][byte], count
                below += [(node, b, child) for b, child in children[node].items()]
            level = below
        self._children, self._fail, self._popped = children, fail, popped

    def count(self, word: bytes) -> int:
        children, fail, popped = self._children, self._fail, self._popped
        node = tokens = 0
        for byte in word:
            while byte not in children[node]:
                tokens += popped[node]
                node = fail[node]
            node = children[node][byte]
        while node:
            tokens += popped[node]
            node = fail[node]
        return tokens


class _Counts(dict):
    """Token counts of words, computed when first asked for."""

    def __init__(self, automaton: LongestMatch):
        self._automaton = automaton

    def __missing__(self, word: bytes) -> int:
        count = self[word] = self._automaton.count(b" " + word)
        return count


def count_tokens(rows: DataFrame, vocabulary: list[bytes], text: str = "text", name: str = "n_tokens",
                 keep: list[str] | None = None) -> DataFrame:
    """Return the columns ``keep`` with ``n_words`` and ``name``, the token count of the whole text.

    A word is what stands between ASCII white space. It is matched with one
    space before it, as vocabularies of word starts expect. NULL, empty and
    blank texts have 0 words and tokens. Repeated rows each get their count.
    """
    keep = [c for c in (rows.columns if keep is None else keep) if c not in ("n_words", name)]
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by the vocabulary file
    source = rows.select(*[F.col(c) for c in keep], F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1]),
                        "n_words bigint", f"`{name}` bigint"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(LongestMatch(shared.value))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(len(keep)).cast(pa.binary()):
                split = (text.as_py() or b"").split()
                words.append(len(split))
                tokens.append(sum(map(counts.__getitem__, split)))
                if len(counts) > REMEMBERED_WORDS:
                    counts.clear()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                [*keep, "n_words", name])

    return source.mapInArrow(count, schema)
