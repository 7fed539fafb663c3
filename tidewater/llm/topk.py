"""Exact top-k search by inner product over sparse integer vectors.

Vectors are cut into blocks of bounded size, and every block of queries meets
every block of candidates in one task. There the candidates are turned into
posting lists, one for each component. Each query component scatters its
weight times a posting list into a dense score array. The block's best rows are picked by
partition selection, and the blocks' winners are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_096
_TILE = (2_048, 256)  # candidates and queries scored at once, so that scores stay in cache


def quantised(vector: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component, x taken as a double."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))


def is_finite(vector: str) -> Column:
    """True for a vector that is neither NULL nor holds NULL, NaN or infinite components."""
    odd = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _postings(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each component, the rows where it isn't zero and its weights there."""
    return [(found := np.flatnonzero(column), column[found]) for column in rows.T]


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id, without the query's own row."""
    places = np.flatnonzero(ids != own)
    if len(places) > k:
        s = scores[places]
        places = places[s >= np.partition(s, len(s) - k)[len(s) - k]]
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _merge(winners: list[tuple[np.ndarray, ...]], k: int) -> list[np.ndarray]:
    """The k best of each query over all tiles, so that a block sends no more than that."""
    query, ids, scores = (np.concatenate(c) for c in zip(*winners))
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[kept], ids[order][kept], scores[order][kept]]


def _score_blocks(k: int):
    def score(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(candidates) and len(queries):
            ids, query_ids = candidates["_id"].to_numpy(), queries["_id"].to_numpy()
            rows, asked = _matrix(candidates["_vector"]), _matrix(queries["_vector"])
            for a in range(0, len(rows), _TILE[0]):
                postings, tile_ids = _postings(rows[a:a + _TILE[0]]), ids[a:a + _TILE[0]]
                for b in range(0, len(asked), _TILE[1]):
                    tile = asked[b:b + _TILE[1]]
                    scores = np.zeros((len(tile_ids), len(tile)), np.int64)
                    for (places, weights), term in zip(postings, tile.T):
                        if len(places) and term.any():
                            scores[places] += weights[:, None] * term
                    for q, column in enumerate(np.ascontiguousarray(scores.T)):
                        best = _best(column, tile_ids, query_ids[b + q], k)
                        found.append((np.full(len(best), query_ids[b + q]), tile_ids[best], column[best]))
        columns = _merge(found, k) if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return score


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, *, vec_id: str = "vec_id", vector: str = "vector",
          candidates_per_block: int = CANDIDATES_PER_BLOCK, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    ``vector`` holds integers. Rows with a NULL id or vector take no part, and a
    row is no candidate for queries of its own id. Ties go to the smaller id;
    a repeated row is a candidate each time, but a query id asks once, with its
    smallest vector. Scores must fit 64 bits.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("_id"), F.col(vector).alias("_vector"),
                          is_query.alias("_query")).where("_id is not null and _vector is not null")
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("_query")).first()
    parts, asks = max(1, ceil(n_rows / candidates_per_block)), max(1, ceil(n_queries / queries_per_block))
    place = lambda n: F.pmod(F.xxhash64("_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    candidates = rows.select("_id", "_vector", place(parts).alias("_part"), every(asks).alias("_ask"))
    queries = (rows.where("_query").groupBy("_id").agg(F.min("_vector").alias("_vector"))
               .select("_id", "_vector", every(parts).alias("_part"), place(asks).alias("_ask")))
    winners = candidates.groupBy("_part", "_ask").cogroup(queries.groupBy("_part", "_ask")).applyInArrow(
        _score_blocks(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (winners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
