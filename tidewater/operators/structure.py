"""Structure of directed graphs: strongly connected components and triangles.

Strong components are found for many parts of a graph at once. Every vertex
learns the first vertex, in one fixed order, that reaches it. Such a first vertex and
all that lead back to it, among those that it was first to reach, form a component. The
order starts with the vertices that have most links, which usually lie in the largest component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.operators.graph import by_source, distinct_edges, vertices
from tidewater.operators.joins import materialize
from tidewater.session import remove_tree, work_dir


def smallest_reaching(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``vertex, label``: the smallest of ``labels(vertex, label)`` among all vertices that reach the vertex, itself included.

    Vertices that no label reaches are left out. A label is passed on only in the step after it
    arrived. Each step writes the labels to the checkpoint folder, until none changes.
    """
    spark, written, links = edges.sparkSession, None, by_source(edges)
    labels = labels.where("label is not null").select("vertex", "label", F.lit(True).alias("new"))
    while True:
        passed = labels.where("new").join(links, F.col("vertex") == F.col("src")).select(F.col("dst").alias("vertex"), "label")
        both = labels.select("vertex", "label", F.col("label").alias("before")).unionByName(passed, allowMissingColumns=True)
        labels = both.groupBy("vertex").agg(F.min("label").alias("label"), F.min("before").alias("before")).select(
            "vertex", "label", (~F.col("label").eqNullSafe(F.col("before"))).alias("new"))
        changes, path = Observation(), work_dir(spark, "labels")
        labels.observe(changes, F.count_if("new").alias("n")).write.parquet(path)
        if written:
            remove_tree(spark, written)
        written, labels = path, spark.read.parquet(path)
        if not changes.get["n"]:
            links.unpersist()
            return labels.select("vertex", "label")


def strong_components(edges: DataFrame, largest_only: bool = False) -> DataFrame:
    """``vertex, component``: vertices share a component if each reaches the other along the edges.

    A component is named by one of its vertices. With ``largest_only`` the search ends as
    soon as the vertices left are fewer than the largest component has; they come back as single ones.
    """
    links = materialize(distinct_edges(edges).where("src != dst"), "links")
    everyone, found, largest = vertices(edges), None, 1
    while True:
        degree = links.select("src").groupBy("src").agg(F.count("*").alias("_out")).join(
            links.groupBy(F.col("dst").alias("src")).agg(F.count("*").alias("_in")), "src")
        # Who lacks a link in or out is a component of its own.
        order = [-F.col("_out") * F.col("_in"), F.xxhash64("src"), F.col("src")]
        live = materialize(degree.orderBy(*order).select(F.col("src").alias("vertex"), F.monotonically_increasing_id().alias("label")), "live")
        left = live.count()
        if left < (largest if largest_only and largest > 1 else 1):
            break
        ends = live.select("vertex")
        links = materialize(links.join(ends.withColumnRenamed("vertex", "src"), "src").join(
            ends.withColumnRenamed("vertex", "dst"), "dst").select("src", "dst"), "links")
        first = smallest_reaching(links, live)
        of = lambda end: first.select(F.col("vertex").alias(end), F.col("label").alias(f"_{end}"))
        inside = materialize(links.join(of("src"), "src").join(of("dst"), "dst").where("_src = _dst").select("src", "dst"), "links")
        # A first vertex keeps its own label. Among those it was first to reach, its id goes back to all that reach it.
        roots = first.join(live, ["vertex", "label"], "left_semi").select("vertex", F.col("vertex").alias("label"))
        new = smallest_reaching(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots).withColumnRenamed(
            "label", "component")
        largest = max(largest, new.groupBy("component").count().agg(F.max("count")).first()[0])
        found = new if found is None else found.unionByName(new)
        gone = new.select("vertex")
        links = materialize(inside.join(gone, F.col("src") == F.col("vertex"), "left_anti").join(
            gone, F.col("dst") == F.col("vertex"), "left_anti"), "links")
    if found is None:
        return everyone.select("vertex", F.col("vertex").alias("component"))
    return everyone.join(found, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def _degrees(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("a", "b")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count("*").alias("degree"))


def _upwards(links: DataFrame, ways: tuple[str, str] | None = None, degree: DataFrame | None = None) -> DataFrame:
    """``links(a, b)`` as ``src, dst`` with the end that has more links last; the columns ``ways`` swap with the ends."""
    degree = materialize(_degrees(links), "degrees") if degree is None else degree
    of = lambda end: degree.select(F.col("vertex").alias(end), F.struct("degree", "vertex").alias(f"_{end}"))
    known = links.join(of("a"), "a").join(of("b"), "b")
    up = F.col("_a") < F.col("_b")
    turned = lambda one, other: F.when(up, F.col(one)).otherwise(F.col(other))
    pairs = [("a", "b", "src"), ("b", "a", "dst")] + ([(*ways, ways[0]), (*ways[::-1], ways[1])] if ways else [])
    return known.select(*(turned(one, other).alias(name) for one, other, name in pairs))


def triangles(links: DataFrame) -> DataFrame:
    """``vertex, degree, triangles`` for ``links(a, b)``, which hold each linked pair once and no self links.

    Links point to the end with more links. So no vertex has more than the root of twice
    all links going out, and each triangle is seen once: from its first link, as a common target of both ends.
    """
    degree = materialize(_degrees(links), "degrees")
    directed = materialize(_upwards(links, degree=degree), "directed")
    targets = directed.groupBy("src").agg(F.collect_list("dst").alias("targets"))
    both = directed.join(targets, "src").join(targets.select(F.col("src").alias("dst"), F.col("targets").alias("_theirs")), "dst")
    shared = both.select("src", "dst", F.array_intersect("targets", "_theirs").alias("_shared")).where(F.size("_shared") > 0)
    corner = lambda vertex, n: F.struct(vertex.alias("vertex"), n.cast("bigint").alias("n"))
    corners = shared.select(F.inline(F.concat(
        F.array(corner(F.col("src"), F.size("_shared")), corner(F.col("dst"), F.size("_shared"))),
        F.transform("_shared", lambda vertex: corner(vertex, F.lit(1))))))
    counted = corners.groupBy("vertex").agg(F.sum("n").alias("triangles"))
    return degree.join(counted, "vertex", "left").select("vertex", "degree", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def bypassed(edges: DataFrame) -> DataFrame:
    """The edges ``src, dst`` whose source also links to a target of ``dst``.

    ``edges(src, dst)`` are distinct and no self links. Each triangle of linked vertices is looked at
    once, from the link between the two that have fewest links. So a vertex that very many
    link to brings no list of them together.
    """
    forward = F.col("src") < F.col("dst")
    links = edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.bool_or(forward).alias("_ab"), F.bool_or(~forward).alias("_ba"))
    directed = materialize(_upwards(links, ("_ab", "_ba")), "directed")  # _ab: the link leads from src to dst
    lists = directed.groupBy("src").agg(F.collect_list(F.when(F.col("_ab"), F.col("dst"))).alias("_to"),
                                        F.collect_list(F.when(F.col("_ba"), F.col("dst"))).alias("_from"))
    theirs = lists.select(F.col("src").alias("dst"), F.col("_to").alias("_their_to"), F.col("_from").alias("_their_from"))
    met = directed.join(lists, "src").join(theirs, "dst")
    edge = lambda src, dst: F.struct(src.alias("src"), dst.alias("dst"))
    src, dst = F.col("src"), F.col("dst")

    def third(link: str, ours: str, their: str, found) -> Column:
        return F.when(F.col(link), F.transform(F.array_intersect(ours, their), found))

    direct = F.arrays_overlap("_to", "_their_to")  # both ends link to a third vertex
    cases = [F.when(F.col("_ab") & direct, F.array(edge(src, dst))), F.when(F.col("_ba") & direct, F.array(edge(dst, src))),
             third("_ab", "_to", "_their_from", lambda v: edge(src, v)), third("_ba", "_from", "_their_to", lambda v: edge(dst, v)),
             third("_ab", "_from", "_their_from", lambda v: edge(v, src)), third("_ba", "_from", "_their_from", lambda v: edge(v, dst))]
    return met.select(F.inline(F.flatten(F.array_compact(F.array(*cases))))).distinct()
