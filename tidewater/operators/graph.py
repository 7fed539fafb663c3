"""Directed-graph operators on an edge DataFrame ``(src, dst)``.

Vertices are the distinct endpoints of the edges. Degrees are computed with a
single aggregation (no vertex/edge join): every distinct edge contributes a 1
to its destination and a 0 to its source, so vertices nobody links to still
appear with 0. Breadth-first search runs one Spark join per level; each new
level is written to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute only the current level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_summary, materialize
from tidewater.session import work_dir

#: Targets of one source that are paired in one row.
SHARED_TILE = 500


def distinct_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each ``(src, dst)`` pair once."""
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """Every id that appears as a source or a destination, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def in_degree(edges: DataFrame) -> DataFrame:
    """In-degree of every vertex over distinct edges, zeros included."""
    d = distinct_edges(edges)
    contributions = d.select(F.col("dst").alias("vertex"), F.lit(1).alias("_c")).unionByName(
        d.select(F.col("src").alias("vertex"), F.lit(0).alias("_c")))
    return contributions.groupBy("vertex").agg(F.sum("_c").cast("bigint").alias("in_degree"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """How many vertices have each in-degree."""
    return degrees.groupBy("in_degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def top_by_degree(degrees: DataFrame, k: int, id_col: str = "vertex") -> DataFrame:
    """The ``k`` vertices of largest in-degree, ties to the smaller id, with their 1-based rank.

    ``orderBy(...).limit(k)`` keeps a bounded top-k per task, so only k rows meet.
    """
    order = [F.col("in_degree").desc(), F.col(id_col).asc()]
    top = degrees.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def neighbors(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """``(vertex, neighbor, direction)`` for query vertices ``ids``: ``in`` (neighbor -> vertex), ``out``."""
    d = distinct_edges(edges)
    q = ids.select(F.col("vertex").alias("_q")).distinct()
    incoming = d.join(q, d["dst"] == q["_q"]).select(
        F.col("dst").alias("vertex"), F.col("src").alias("neighbor"), F.lit("in").alias("direction"))
    outgoing = d.join(q, d["src"] == q["_q"]).select(
        F.col("src").alias("vertex"), F.col("dst").alias("neighbor"), F.lit("out").alias("direction"))
    return incoming.unionByName(outgoing)


def shared_sources(edges: DataFrame, tile: int = SHARED_TILE) -> DataFrame:
    """``a, b, n_common, n_either``: vertices ``a < b`` that share sources, how many, and how many link to either.

    ``edges`` are distinct. The targets of one source are cut into tiles of about ``tile``, and
    each two tiles are paired in a row of their own, so a source with very many targets is spread over
    many tasks. Pairs are counted before they are shuffled.
    """
    known = attach_summary(edges, edges.groupBy("dst").agg(F.count("*").alias("n")), ["dst"], weight_col="n",
                           salt_cols=["src"]).withColumnRenamed("n", "sources")
    tiles = F.ceil(F.col("n") / F.lit(tile)).cast("int")
    known = attach_summary(known, edges.groupBy("src").agg(F.count("*").alias("n")).where("n > 1"), ["src"],
                           weight_col="n", salt_cols=["dst"]).withColumn("_tiles", tiles)
    known = known.withColumn("_own", F.pmod(F.xxhash64("dst"), F.col("_tiles")).cast("int"))
    placed = known.select("src", "_own", F.struct(F.col("dst").alias("id"), "sources").alias("target"),
                          F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_other"))
    first, last = F.least("_own", "_other").alias("first"), F.greatest("_own", "_other").alias("last")
    side = lambda tile: F.collect_list(F.when(F.col("_own") == F.col(tile), F.col("target")))
    tiled = placed.select("src", "_own", "target", first, last).groupBy("src", "first", "last").agg(
        side("first").alias("left"), side("last").alias("right"))
    pairs = tiled.select("first", "last", "right", F.explode("left").alias("a")).select(
        "first", "last", "a", F.explode("right").alias("b")).where("first < last or a.id < b.id")
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    counted = ordered.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(
        F.count("*").alias("n_common"), F.max(F.col("a.sources") + F.col("b.sources")).alias("_all"))
    return counted.select("a", "b", "n_common", (F.col("_all") - F.col("n_common")).alias("n_either"))


def undirected(edges: DataFrame) -> DataFrame:
    """Each edge in both directions."""
    d = edges.select("src", "dst")
    return d.unionByName(d.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _adjacency(edges: DataFrame) -> DataFrame:
    return materialize(distinct_edges(edges).where(F.col("src") != F.col("dst")))


def bfs(edges: DataFrame, source: DataFrame, with_paths: bool = False, targets: DataFrame | None = None,
        max_hops: int | None = None) -> DataFrame:
    """Least hop count from ``source`` (one row, column ``vertex``) to every reachable vertex.

    With ``with_paths`` each vertex also gets the lexicographically smallest
    shortest path: all parents of a vertex sit one level up and their paths
    have equal length, so the smallest path is the smallest parent path with
    the vertex appended. With ``targets`` the search stops as soon as all of
    them are reached; ``max_hops`` bounds the depth (no bound by default).

    Each level costs one shuffle: the candidates and the visited set are
    grouped by vertex together, keeping vertices not seen before. The visited
    set is one Parquet folder partitioned by hop count. Each new level is
    written as a partition of its own, which is the next frontier.
    """
    spark = edges.sparkSession
    adj = _adjacency(edges)
    visited = work_dir(spark, "bfs-visited")
    start = source.select(F.col("vertex").cast("bigint").alias("vertex")).where(F.col("vertex").isNotNull())
    cols = [F.col("vertex"), F.lit(0).alias("hops")]
    if with_paths:
        cols.append(F.array(F.col("vertex")).alias("path"))
    first = start.select(*cols)
    if first.isEmpty():
        return first.select("vertex", F.col("hops").cast("int"), *(["path"] if with_paths else []))
    schema = first.drop("hops").schema
    everyone = lambda: spark.read.schema(first.schema).parquet(visited)
    first.drop("hops").write.parquet(f"{visited}/hops=0")
    wanted = materialize(targets.select("vertex").where("vertex is not null").distinct()) if targets is not None else None
    missing = _rest(wanted, everyone())
    level, size = 0, 1
    while size and missing != 0 and (max_hops is None or level < max_hops):
        frontier = spark.read.schema(schema).parquet(f"{visited}/hops={level}")
        level += 1
        step = frontier.join(adj, frontier["vertex"] == adj["src"])
        cand = step.select(F.col("dst").alias("vertex"), F.lit(0).alias("_seen"),
                           *([F.concat("path", F.array("dst")).alias("path")] if with_paths else []))
        seen = everyone().select(
            "vertex", F.lit(1).alias("_seen"), *([F.lit(None).cast("array<bigint>").alias("path")]
                                                 if with_paths else []))
        merged = cand.unionByName(seen).groupBy("vertex").agg(
            F.max("_seen").alias("_seen"), *([F.min("path").alias("path")] if with_paths else []))
        new = merged.where(F.col("_seen") == 0).drop("_seen")
        written = Observation()
        new.observe(written, F.count(F.lit(1)).alias("n")).write.parquet(f"{visited}/hops={level}")
        size = written.get["n"]
        missing = _rest(wanted, everyone()) if size else missing
    return everyone().select("vertex", F.col("hops").cast("int"), *(["path"] if with_paths else []))


def by_source(links: DataFrame) -> DataFrame:
    """``links`` held by the executors, dealt out and sorted by ``src``, so that a join on it moves only the other side.

    The caller lets go of them with ``unpersist``.
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(parts, "src").sortWithinPartitions("src").persist()


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Rank of every vertex: the share of visits of a reader who follows links and now and then jumps anywhere.

    Each rank lies within ``tolerance``, relative to its size, of the exact
    one. A vertex without outgoing edges passes its rank to all vertices alike.
    That adds the same amount everywhere, so the ranks are found without it and
    scaled to a sum of 1 at the end.

    Every vertex starts with an amount of 1. In each step, vertices keep what they hold as part of
    their rank and pass it on along their links, damped. Amounts of at most half the tolerance wait until
    more arrives, so a step costs no more than the links of vertices that still gain. An amount
    of 1 everywhere makes up the whole ranks; so once none is above the tolerance, no
    rank lacks more than that share of itself.
    """
    spark = edges.sparkSession
    d = distinct_edges(edges)
    stored = materialize(d.join(d.groupBy("src").agg(F.count(F.lit(1)).alias("out")), "src"), "links")
    links, path, step = by_source(stored), work_dir(spark, "ranks"), 0
    amounts = vertices(stored).select("vertex", F.lit(1.0).alias("amount"))
    schema, passes = amounts.schema, F.col("amount") > tolerance / 2
    while True:
        written = Observation()
        amounts.observe(written, F.max("amount").alias("most")).write.parquet(f"{path}/step={step}")
        if (written.get["most"] or 0.0) <= tolerance:
            break
        amounts = spark.read.schema(schema).parquet(f"{path}/step={step}")
        passed = amounts.where(passes).join(links, F.col("vertex") == F.col("src")).select(
            F.col("dst").alias("vertex"), (damping * F.col("amount") / F.col("out")).alias("amount"))
        amounts = amounts.where(~passes).unionByName(passed).groupBy("vertex").agg(F.sum("amount").alias("amount"))
        step += 1
    links.unpersist()
    kept = spark.read.schema(schema.add("step", "integer")).parquet(path).where(passes | (F.col("step") == step))
    ranks = materialize(kept.groupBy("vertex").agg(F.sum("amount").alias("rank")), "ranks")
    total = ranks.agg(F.sum("rank").alias("_total"))
    return ranks.crossJoin(F.broadcast(total)).select("vertex", (F.col("rank") / F.col("_total")).alias("rank"))


def _rest(wanted: DataFrame | None, visited: DataFrame) -> int | None:
    """How many of the ``wanted`` vertices are not visited yet; None if none are named."""
    return None if wanted is None else wanted.join(visited, "vertex", "left_anti").count()
