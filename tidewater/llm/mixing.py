"""Mixing sources to target weights within exact word budgets.

Every row gets a hash-random key. Keys split each source into equal ranges of
a bounded row count; rows are sorted inside their range and word counts are
summed along the source, range by range, so a source holding a third of all
rows is spread over many tasks. A source's budget is cut exactly at that
running sum. A budget beyond the source's own size first repeats all of it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one source that are sorted together.
ROWS_PER_RANGE = 10_000
#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
ADDED = ["source_size", "target", "taken"]


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; NULL and empty texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_out(sizes: list[int], weights: Iterable[float], max_repeats: float = 3.0) -> list[float]:
    """Targets that share the sum of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a capped source cannot take is shared again among the others by weight.
    """
    weights, total = list(weights), float(sum(sizes))
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        capped = [i for i in open_ if weights[i] * unit > max_repeats * sizes[i]]
        for i in capped or open_:
            targets[i] = float(max_repeats * sizes[i]) if capped else weights[i] * unit
            total -= targets[i]
        open_ = [i for i in open_ if i not in set(capped)] if capped else []
    return targets


def mix_sources(rows: DataFrame, source: str, size: str, identity: list[str], *, weights: Iterable[float] = WEIGHTS,
                max_repeats: float = 3.0, seed: int = 1, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the words the mix takes of each row.

    ``weights`` repeat over the sources in code-point order, NULL last. The row
    on a budget's edge gives only the words that are left, so every source
    gives its target to the word. ``identity`` names the columns that tell rows
    apart; rows alike in them are interchangeable. The outcome depends on the
    rows and ``seed`` alone. Input columns named like the added ones are replaced, all others stay.
    """
    rows = rows.drop(*ADDED)
    names = {name: f"c{i}" for i, name in enumerate(rows.columns)}  # so none meets a column of the work
    mixed = _mix(rows.toDF(*names.values()), names[source], names[size], [names[c] for c in identity], list(weights),
                 max_repeats, seed, rows_per_range)
    return mixed.select(*(F.col(plain).alias(name) for name, plain in names.items()), *ADDED)


def _mix(rows: DataFrame, source: str, size: str, identity: list[str], weights: list[float], max_repeats: float,
         seed: int, rows_per_range: int) -> DataFrame:
    spark = rows.sparkSession
    totals = rows.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))  # UTF-8 order is code-point order
    targets = share_out([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], max_repeats)
    plan = spark.createDataFrame(
        [(r.source, r["size"], t, -(-r.n // rows_per_range)) for r, t in zip(totals, targets, strict=True)],
        "_source string, source_size bigint, target double, _ranges bigint")  # one row for each source
    keyed = (rows.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_source")))
             .withColumn("_key", F.xxhash64(*identity, F.lit(seed)))
             .withColumn("_range", F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * F.col("_ranges"))))
    per_range = keyed.groupBy("_source", "_range").agg(F.sum(size).alias("_in_range"))
    along = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = per_range.select(F.col("_source").alias("_s"), F.col("_range").alias("_r"),
                              F.coalesce(F.sum("_in_range").over(along), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy("_source", "_range").orderBy("_key", *identity, size)
              .rowsBetween(Window.unboundedPreceding, -1))
    keyed = keyed.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    keyed = keyed.join(before, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    budget = F.floor("target")
    repeats = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - repeats * F.col("source_size") - F.col("_before") - F.col("_inside")
    taken = F.col(size) * repeats + F.greatest(F.lit(0), F.least(F.col(size), rest))
    return keyed.withColumn("taken", taken.cast("bigint"))
