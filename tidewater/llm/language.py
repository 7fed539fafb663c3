"""Language identification by a bidirectional gated recurrent network over bytes.

A text is read whole, in stretches of ``STRETCH`` bytes, once forwards and once
backwards. At every byte both states together give each language's probability,
and a text's probabilities are the means over its bytes. The network is trained in
numpy by backpropagation through time on stretches of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import blocks

STRETCH = 64
UNITS = 6
#: Texts learned from for each language, at most, and stretches of each text.
TEXTS_PER_LANGUAGE, STRETCHES_PER_TEXT = 800, 4
UNDETERMINED = "und"


def _stretches(column: pa.Array, size: int = 1 << 17) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``first_row, bytes (place, stretch), length of each stretch, its text``; the rest of a stretch is zero."""
    for row, offsets, data in blocks(column, size):
        lengths = np.diff(offsets)
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(STRETCH, lengths[text] - nth * STRETCH)
        at = offsets[text] + nth * STRETCH
        place = np.arange(STRETCH)[:, None]
        inside = place < length
        yield row, np.where(inside, data[np.where(inside, at + place, 0)], 0), length, text


def _gate(x: np.ndarray) -> np.ndarray:
    """A sigmoid of straight lines, in place: 0 below -2, 1 above 2."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


class _Reader:
    """One direction: a gated recurrent layer whose input weights are a column for each byte.

    Arrays hold a row for each unit and a column for each stretch. The first
    two thirds of the weights belong to the update and reset gates.
    """

    def __init__(self, random: np.random.Generator):
        self.input = random.normal(0, 0.3, (3 * UNITS, 256)).astype(np.float32)
        self.state = random.normal(0, UNITS ** -0.5, (3 * UNITS, UNITS)).astype(np.float32)

    def read(self, text: np.ndarray, tape: list | None = None) -> np.ndarray:
        """States after every byte: place, unit, stretch."""
        n = UNITS
        states = np.zeros((len(text) + 1, n, text.shape[1]), np.float32)
        for place, byte in enumerate(text):
            h, out = states[place], states[place + 1]
            x, u = self.input.take(byte, 1, mode="clip"), self.state @ h
            gates = _gate(np.add(x[:2 * n], u[:2 * n], out=x[:2 * n]))
            new = np.multiply(gates[n:], u[2 * n:])
            new += x[2 * n:]
            np.clip(new, -1, 1, out=new)
            if tape is not None:
                tape.append((h, gates, new, u[2 * n:]))
            np.subtract(h, new, out=out)
            out *= gates[:n]
            out += new
        return states[1:]

    def slopes(self, text: np.ndarray, tape: list, above: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time from the slopes at every state."""
        n = UNITS
        state = np.zeros_like(self.state)
        at_bytes = np.empty((*text.shape, 3 * n), np.float32)
        back = np.zeros((n, text.shape[1]), np.float32)
        for place in range(len(text) - 1, -1, -1):
            h, gates, new, u = tape[place]
            z, r = gates[:n], gates[n:]
            back = back + above[place]
            d_new = back * (1 - z) * (np.abs(new) < 1)
            d_gates = np.concatenate([back * (h - new), d_new * u]) * (0.25 * ((gates > 0) & (gates < 1)))
            at_bytes[place] = np.concatenate([d_gates, d_new]).T
            d_u = np.concatenate([d_gates, d_new * r])
            state += d_u @ h.T
            back = back * z + self.state.T @ d_u
        order = np.argsort(text, axis=None, kind="stable")
        seen, first = np.unique(text.ravel()[order], return_index=True)
        input_ = np.zeros_like(self.input)
        input_[:, seen] = np.add.reduceat(at_bytes.reshape(-1, 3 * n)[order], first).T
        return [input_, state]


class Network:
    """Both readers and the output layer."""

    def __init__(self, languages: list[str], seed: int = 11):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [_Reader(random), _Reader(random)]
        self.out = random.normal(0, 0.3, (len(languages), 2 * UNITS + 1)).astype(np.float32)

    def labels(self, text: np.ndarray, tapes: tuple = (None, None)) -> tuple[np.ndarray, list[np.ndarray]]:
        """Probabilities of every place, language and stretch, and the states behind them."""
        ahead, behind = self.readers
        states = [ahead.read(text, tapes[0]), behind.read(text[::-1], tapes[1])[::-1]]
        p = self.out[:, :UNITS] @ states[0]
        p += self.out[:, UNITS:-1] @ states[1]
        p += self.out[:, -1:]
        p -= p.max(1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(1, keepdims=True)
        return p, states

    def fit(self, text: np.ndarray, length: np.ndarray, truth: np.ndarray, steps: int = 250, batch: int = 96,
            rate: float = 0.02) -> Network:
        random = np.random.default_rng(2)
        weights = [w for r in self.readers for w in (r.input, r.state)] + [self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, text.shape[1], batch)
            seen, tapes = text[:, rows], ([], [])
            error, states = self.labels(seen, tapes)
            inside = (np.arange(len(text))[:, None] < length[rows])[:, None]
            error[:, truth[rows], np.arange(batch)] -= 1
            error *= inside / np.float32(inside.sum())
            above = [self.out[:, :UNITS].T @ error, self.out[:, UNITS:-1].T @ error]
            slopes = [*self.readers[0].slopes(seen, tapes[0], above[0]),
                      *self.readers[1].slopes(seen[::-1], tapes[1], above[1][::-1]),
                      np.hstack([*(np.einsum("plb,pub->lu", error, s, optimize=True) for s in states),
                                 error.sum((0, 2))[:, None]])]
            for w, g, m, v in zip(weights, slopes, first, second):  # Adam, in place
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def texts(self, column: pa.Array) -> np.ndarray:
        """Mean language probabilities over all bytes of every text; zeros for empty ones."""
        out = np.zeros((len(column), len(self.languages)))
        total = np.zeros(len(column))
        for row, text, length, owner in _stretches(column):
            if len(owner):
                p = self.labels(text)[0]
                p *= (np.arange(STRETCH)[:, None] < length)[:, None]
                np.add.at(out, row + owner, p.sum(0).T)
                np.add.at(total, row + owner, length)
        return out / np.maximum(total, 1)[:, None]


def train(texts: DataFrame, text: str = "text", language: str = "lang", *, limit: int = TEXTS_PER_LANGUAGE) -> Network | None:
    """Train on up to ``limit`` texts of each language, those of the smallest text hashes; None without any."""
    labelled = texts.where(F.col(language).isNotNull() & F.col(text).isNotNull() & (F.col(text) != ""))
    chosen = labelled.select(F.col(language).alias("_lang"), F.xxhash64(text).alias("_hash")).distinct()
    # First within 256 parts of a language, so that no task sorts all texts of a common one.
    for part in (["_lang", F.pmod("_hash", F.lit(256))], ["_lang"]):
        order = Window.partitionBy(*part).orderBy("_hash")
        chosen = chosen.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= limit).drop("_n")
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("hash"))
    rows = rows.join(F.broadcast(chosen), (F.col("lang") == F.col("_lang")) & (F.col("hash") == F.col("_hash"))).select(
        "text", "lang", "hash")  # ``limit`` hashes for each language

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, length, owner in _stretches(batch["text"]):
                first = np.searchsorted(owner, np.arange(owner.max(initial=-1) + 1))
                count = np.diff(np.append(first, len(owner)))
                places = np.unique(first[:, None] + np.arange(STRETCHES_PER_TEXT) * count[:, None] // STRETCHES_PER_TEXT)
                at = pa.array(row + owner[places])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([text[:n, p].astype(np.uint8).tobytes() for p, n in zip(places, length[places])], pa.binary()),
                     batch["lang"].take(at), batch["hash"].take(at)], ["bytes", "lang", "hash"])

    sample = rows.mapInArrow(cut, "bytes binary, lang string, hash bigint").distinct().toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["hash", "lang", "bytes"])
    languages = sorted(sample["lang"].unique(), key=str.encode)
    length = sample["bytes"].str.len().to_numpy()
    text = np.frombuffer(b"".join(bytes(b).ljust(STRETCH, b"\0") for b in sample["bytes"]), np.uint8).reshape(-1, STRETCH).T
    return Network(languages).fit(text, length, sample["lang"].map(languages.index).to_numpy())


def identify(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang", *,
             learn_from: Column | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row: the likeliest language of the whole text and its probability.

    Learns from the labelled rows that meet ``learn_from``. A text that is NULL
    or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    network = train(docs if learn_from is None else docs.where(learn_from), text, language)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            known = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool) & (network is not None)
            share = network.texts(batch["text"]) if network else np.zeros((len(batch), 1))
            names = np.array([*(network.languages if network else []), UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[np.where(known, share.argmax(1), len(names) - 1)], pa.string()),
                 pa.array(np.where(known, np.clip(share.max(1), 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(run, schema)
