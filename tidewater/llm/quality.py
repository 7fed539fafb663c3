"""Text quality by word vectors from random indexing and a small calibrated network.

Every token has a fixed random index vector with few non-zero entries. A
token's word vector is the sum of the index vectors of the tokens around it,
over all texts of the collection. A text is the mean and spread of its word vectors and
the mean product of neighbouring ones, which shows repetition. A two-layer network, trained on labelled texts, gives the probability of label 1,
and a temperature fitted on texts kept out of training calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import SpanHashes, blocks, runs

#: Tokens are counted in so many hashed rows, each a vector of ``DIMENSIONS`` numbers.
ROW_BITS, DIMENSIONS = 14, 32
#: Non-zero entries of an index vector, and neighbours on either side.
ENTRIES, REACH = 2, 2
#: Labelled texts the network is fitted on, at most; those of the smallest id hashes.
TRAINING_TEXTS = 20_000

#: Letters and digits form words, every other mark forms runs of itself, white space forms nothing.
_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = 1
_KINDS[[0, 9, 10, 11, 12, 13, 32]] = 0


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all tokens, and the first token of every text and the end."""
    starts, ends = runs(_KINDS[data], offsets)
    rows = SpanHashes(data).of(starts, ends) >> np.uint64(64 - ROW_BITS)
    return rows.astype(np.int64), np.searchsorted(starts, offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The non-zero places and signs of every row's index vector."""
    random = np.random.default_rng(5)
    size = (1 << ROW_BITS, ENTRIES)
    return random.integers(0, DIMENSIONS, size), random.choice([-1.0, 1.0], size)


def word_vectors(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of all token rows over every whole text, each of length 1 (or 0 if never seen)."""
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        total = np.zeros((1 << ROW_BITS) * DIMENSIONS)
        for batch in batches:
            for _, offsets, data in blocks(batch.column(0)):
                rows, first = _tokens(data, offsets)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in range(1, REACH + 1):
                    near = text[step:] == text[:-step]
                    left, right = rows[:-step][near], rows[step:][near]
                    for word, other in ((left, right), (right, left)):
                        for entry in range(ENTRIES):
                            total += np.bincount(word * DIMENSIONS + places[other, entry], signs[other, entry],
                                                 minlength=len(total))
        total = total.reshape(-1, DIMENSIONS)
        seen = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in total[seen].T.copy())], ["row", *names])

    sums = texts.select(text).mapInArrow(gather, "row bigint, " + ", ".join(f"{n} double" for n in names))
    table = sums.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas()  # 2^ROW_BITS rows at most
    vectors = np.zeros((1 << ROW_BITS, DIMENSIONS), np.float32)
    vectors[table["row"].to_numpy(np.int64)] = table[names].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and mean product of neighbours of every text's word vectors; zeros for texts without tokens."""
    out = [np.empty((0, 3 * DIMENSIONS), np.float32)]
    for _, offsets, data in blocks(column, 1 << 18):
        rows, first = _tokens(data, offsets)
        counts = np.diff(first)
        pooled = np.zeros((len(counts), 3 * DIMENSIONS), np.float32)
        if len(rows):
            own, full = vectors[rows], counts > 0
            n = counts[full, None]
            mean = np.add.reduceat(own, first[:-1][full]) / n
            square = np.add.reduceat(own * own, first[:-1][full]) / n
            own[:-1] *= own[1:]
            own[first[1:][full] - 1] = 0  # the last word has no neighbour in its text
            pooled[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)),
                                      np.add.reduceat(own, first[:-1][full]) / n])
        out.append(pooled)
    return np.concatenate(out)


@dataclass
class Network:
    """Two layers on scaled inputs; ``temperature`` divides the output before the sigmoid."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.centre) / self.scale @ a + b) @ c + d[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, rate: float = 0.01) -> Network:
        """Train on four fifths of the rows and fit the temperature on the others."""
        random = np.random.default_rng(3)
        x, y = x.astype(np.float64), y.astype(np.float64)
        kept_out = np.arange(len(y)) % 5 == 4
        net = cls(x.mean(0), x.std(0) + 1e-3, [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                                                random.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
        inputs, target = (x[~kept_out] - net.centre) / net.scale, y[~kept_out]
        first = [np.zeros_like(w) for w in net.weights]
        second = [np.zeros_like(w) for w in net.weights]
        step = 0
        for epoch in range(epochs):
            for rows in np.array_split(random.permutation(len(target)), max(1, len(target) // 128)):
                a, b, c, d = net.weights
                layer = np.tanh(inputs[rows] @ a + b)
                error = (1 / (1 + np.exp(-np.clip(layer @ c + d[0], -40, 40))) - target[rows]) / len(rows)
                back = error[:, None] * c * (1 - layer * layer)
                slopes = [inputs[rows].T @ back + 1e-4 * a, back.sum(0), layer.T @ error + 1e-4 * c, np.array([error.sum()])]
                step += 1
                for w, g, m, v in zip(net.weights, slopes, first, second):  # Adam
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if kept_out.any():
            logits, truth = net.logits(x[kept_out]), y[kept_out]
            loss = lambda t: np.mean(np.logaddexp(0, logits / t) - truth * logits / t)
            net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
        return net


def train(texts: DataFrame, labels: DataFrame, vectors: np.ndarray, *, key: str = "doc_id", text: str = "text",
          label: str = "quality", limit: int = TRAINING_TEXTS) -> Network | None:
    """Fit the network on up to ``limit`` labelled texts; None if no text has a label.

    A key labelled more than once counts with its smallest label.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.min(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(limit))
    rows = texts.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(text, "_label")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = _pooled(batch.column(0), vectors)
            yield pa.RecordBatch.from_arrays([pa.array(list(pooled), pa.list_(pa.float32())), batch.column(1)], ["x", "y"])

    sample = rows.mapInArrow(pool, "x array<float>, y double").orderBy("x", "y").limit(2 * limit).toPandas()
    if sample.empty:
        return None
    order = np.random.default_rng(1).permutation(len(sample))
    return Network.fit(np.stack(sample["x"])[order], sample["y"].to_numpy()[order])


def _scored(docs: DataFrame, place: int, vectors: np.ndarray, network: Network | None, schema: str, finish) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            pooled = _pooled(batch.column(place), vectors)
            yield finish(batch, network.probability(pooled) if network else np.full(len(batch), 0.5))

    return docs.mapInArrow(run, schema)


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                   learn_from: Column | None = None, label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row: the probability of label 1, and 1 from ``threshold`` on.

    Only label rows that meet ``learn_from`` are learned from. NULL and empty
    texts get the score of a text without words. Without any labelled text every score is 0.5.
    """
    labels = labels if learn_from is None else labels.where(learn_from)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    vectors = word_vectors(texts)
    network = train(texts, labels.withColumnRenamed(doc_id, "doc_id"), vectors, label=label)
    finish = lambda batch, score: pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double, predicted int"
    return _scored(texts, 1, vectors, network, schema, finish)


def drop_low_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                     label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows scored below ``threshold``; learns from all labels."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    vectors = word_vectors(texts)
    network = train(texts, labels.withColumnRenamed(doc_id, "doc_id"), vectors, label=label)
    return _scored(docs, docs.columns.index(text), vectors, network, docs.schema,
                   lambda batch, score: batch.filter(pa.array(score >= threshold)))
