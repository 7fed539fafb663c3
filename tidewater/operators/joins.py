"""Attaching per-key summaries to rows without a skewed shuffle.

A summary (one row per series, file or sensor) is joined back onto the rows it
was computed from. Shuffling the rows by that key would put a hot series —
one station can hold a third of all rows — into a single task. The summary is
therefore written out once (a reliable checkpoint, which also cuts its
lineage), counted, and broadcast when its row count is under a limit. Past the
limit the join falls back to a shuffle join, where adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_dir

#: Largest summary, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
_LIMIT_SETTING = "tidewater.broadcast.maxRows"


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(_LIMIT_SETTING, None)
    return int(value) if value else BROADCAST_ROW_LIMIT


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the copy.

    Unlike ``DataFrame.checkpoint``, which computes its input once to count it
    and again to save it, this computes it once. The copy cuts the lineage,
    so a lost executor recomputes nothing before it, and its file sizes give
    the optimizer real statistics.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lk].eqNullSafe(right[rk]) for lk, rk in pairs])


#: Rows one task should take from a hot key in a salted join.
ROWS_PER_SALT = 5_000_000


def attach_summary(rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner",
                   max_rows: int | None = None, weight_col: str | None = None,
                   salt_cols: list[str] | None = None, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Join ``summary`` (unique on ``keys``) onto ``rows``; NULL keys match NULL keys.

    The summary is materialised and broadcast when it has at most ``max_rows``
    rows. A larger summary that knows how many rows each key has
    (``weight_col``) is joined with salting: a key holding more than
    ``rows_per_salt`` rows is split over ``ceil(weight / rows_per_salt)``
    salts, its summary row copied once per salt and its rows spread by a hash
    of ``salt_cols`` (deterministic, so retried tasks agree). The list of hot
    keys is bounded by ``total rows / rows_per_salt`` and is broadcast.
    Without a weight the fallback is a shuffle join with adaptive skew splitting.
    """
    summary = materialize(summary)
    limit = broadcast_limit(rows) if max_rows is None else max_rows
    if summary.count() <= limit:
        return join_summary(rows, summary, keys, how, broadcast=True)
    if weight_col is None or not salt_cols:
        return join_summary(rows, summary, keys, how)
    n_salts = F.greatest(F.lit(1), F.ceil(F.col(weight_col) / F.lit(rows_per_salt))).cast("int")
    hot = materialize(summary.where(F.col(weight_col) > rows_per_salt).select(*keys, n_salts.alias("_salts")))
    with_salts = join_summary(rows, hot, keys, "left", broadcast=True)
    spread = F.pmod(F.xxhash64(*salt_cols), F.coalesce(F.col("_salts"), F.lit(1)).cast("bigint")).cast("int")
    salted_rows = with_salts.withColumn("_salt", spread).drop("_salts")
    copies = summary.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join_summary(salted_rows, copies, keys + ["_salt"], how).drop("_salt")


def join_summary(rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner",
                 broadcast: bool = False) -> DataFrame:
    """Join ``summary`` (unique on ``keys``) onto ``rows`` in one plan; NULL keys match NULL keys."""
    renamed = summary
    pairs = []
    for i, k in enumerate(keys):
        alias = f"_sk{i}"
        renamed = renamed.withColumnRenamed(k, alias)
        pairs.append((k, alias))
    if broadcast:
        renamed = F.broadcast(renamed)
    joined = rows.join(renamed, null_safe_condition(rows, renamed, pairs), how)
    return joined.drop(*[alias for _, alias in pairs])
