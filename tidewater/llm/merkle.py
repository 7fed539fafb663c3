"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf. Within each part of the data (say, a language) the leaves
are laid out in order, and every two neighbours become their common SHA-256
digest until one is left, the part's root. The parts' roots give the root of all
in the same way. Digests are lower-case hexadecimal text throughout.

Nodes are stored as pages of up to 1,024 neighbours under the digest that they
give, ten levels higher. A page fits one row, so a part of any size needs one
grouping for each factor of 1,024 and no part meets in one task. Proofs are read
from the top: from the root, each page names its children by rank digit, the
digests beside the chosen child are collected on the way, and the segments are
put together from leaf to root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_summary, materialize
from tidewater.operators.ordering import ordered_position

LEVELS = 10  # of a page, which holds up to 2 ** LEVELS nodes


@dataclass
class Manifest:
    """A stored manifest: ``pages`` (part, place, digest, nodes) hold the leaves.

    ``parts`` and ``above`` hold what lies over them, from the top down, as
    records (digest, nodes): first down to the parts' roots, then down to the pages of leaves.
    """

    root: DataFrame
    parts: list[DataFrame]
    above: list[DataFrame]
    pages: DataFrame


def digest_of(*values: str | Column) -> Column:
    """A row's leaf: its values as text in UTF-8, each after its length in bytes and a colon; ``-`` for NULL."""
    text = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text)), 256)


def _above(nodes: Column) -> Column:
    """The next level: every two neighbours become one digest, and so does a last one that is alone."""
    pair = lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256)
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), pair)


def _levels(nodes: Column, place: Column) -> Column:
    """All levels of a page from ``nodes`` up. Only a first page can be a whole tree, which ends with its single node."""
    done = lambda levels: (place == 0) & (F.size(F.element_at(levels, -1)) == 1)
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(nodes), lambda levels, _: F.when(
        done(levels), levels).otherwise(F.concat(levels, F.array(_above(F.element_at(levels, -1))))))


def _paged(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Neighbours on one page: ``part, place, nodes`` with ``values`` of each node in order."""
    page = F.shiftright("place", LEVELS)
    return nodes.groupBy("part", page.alias("_page")).agg(
        F.array_sort(F.collect_list(F.struct("place", *values))).alias("nodes")).withColumnRenamed("_page", "place")


def _with_digest(pages: DataFrame) -> DataFrame:
    top = F.element_at(_levels(F.col("nodes.digest"), F.col("place")), -1)
    return materialize(pages.withColumn("digest", F.get(top, F.lit(0))), "merkle")


def _raise(pages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The roots (part, digest) over ``pages``, and the records between them, from the top down."""
    records = []
    while (pages.agg(F.max("place")).first()[0] or 0) > 0:
        pages = _with_digest(_paged(pages.select("part", "place", "digest"), ["digest"]))
        records.insert(0, _record(pages))
    return pages.select("part", "digest"), records


def _record(pages: DataFrame) -> DataFrame:
    """What is stored for pages: equal ones share a record."""
    children = F.transform("nodes", lambda node: F.struct(node["digest"].alias("digest")))
    return pages.select("digest", children.alias("nodes")).dropDuplicates(["digest"])


def build(rows: DataFrame, part: str, order: list[str], leaf: str, keep: list[str]) -> Manifest:
    """The manifest of ``rows``, whose column ``leaf`` holds their digests.

    Leaves of a part ascend by ``order``, NULL first, ties by digest. Parts
    ascend by their name in UTF-8, NULL first. Repeated rows are a leaf each. The
    columns ``keep`` stay with the leaves. Without rows there is no root.
    """
    name = F.col(part).alias("_name")
    parts = ordered_position(rows.select(name).distinct(), [F.col("_name")], name="part", start=0)
    nodes = attach_summary(rows.select(name, F.struct(*order).alias("order"), F.col(leaf).alias("digest"),
                                       F.struct(*keep).alias("row")), parts, ["_name"]).drop("_name")
    nodes = ordered_position(nodes, [F.col("order"), F.col("digest")], group=["part"], name="place", start=0)
    pages = _with_digest(_paged(nodes, ["digest", "row"]))
    subroots, above = _raise(pages)
    whole = _with_digest(_paged(subroots.select(F.lit(0).alias("part"), F.col("part").alias("place"), "digest"), ["digest"]))
    root, over = _raise(whole)
    return Manifest(root.select("digest"), [*over, _record(whole)], above, pages)


def _descend(found: DataFrame, keep: list[str]) -> DataFrame:
    """From pages with their ``nodes`` to each ``node``, its ``place`` and its ``path``, which ends with the page's own.

    A step of a path is the digest ``beside`` the node (NULL: none) and whether the node is the ``right`` one.
    """
    levels = F.explode(F.array(_levels(F.col("nodes.digest"), F.col("place"))))  # an explode's result isn't computed anew
    found = found.select(*keep, "place", "path", "nodes", levels.alias("_levels"))

    def steps(nth: Column) -> Column:
        def step(level: Column, height: Column) -> Column:
            at = F.call_function("shiftright", nth, height)
            return F.struct(F.get(level, at.bitwiseXOR(F.lit(1))).alias("beside"), (at % 2 == 1).alias("right"))
        return F.transform(F.slice("_levels", 1, F.size("_levels") - 1), step)

    each = F.transform("nodes", lambda node, nth: F.struct(
        node.alias("node"), (F.shiftleft("place", LEVELS) + nth).alias("place"), F.concat(steps(nth), "path").alias("path")))
    return found.select(*keep, F.inline(each))


def proofs(manifest: Manifest) -> DataFrame:
    """``row, leaf, subroot, root, path`` of every leaf; ``fold`` leads from the leaf along its path to the root.

    Whole pages go down together, so what lies above a page is looked up once for up to 1,024 leaves.
    """
    none = F.array().cast("array<struct<beside:string,right:boolean>>")
    found = manifest.root.select("digest", F.col("digest").alias("root"), F.lit(0).cast("bigint").alias("place"),
                                 none.alias("path"))
    for record in manifest.parts:
        found = _descend(found.join(record, "digest"), ["root"]).select("root", "place", "path", "node.digest")
    found = found.select("root", F.col("digest").alias("subroot"), F.col("place").alias("part"),
                         F.lit(0).cast("bigint").alias("place"), "path", "digest")
    for record in manifest.above:
        found = _descend(found.join(record, "digest"), ["root", "subroot", "part"]).select(
            "root", "subroot", "part", "place", "path", "node.digest")
    leaves = _descend(found.join(manifest.pages, ["part", "place", "digest"]), ["root", "subroot"])
    return leaves.select("node.row", F.col("node.digest").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests on its path give."""
    def up(digest: Column, step: Column) -> Column:
        beside = F.coalesce(step["beside"], F.lit(""))
        return F.sha2(F.when(step["right"], F.concat(beside, digest)).otherwise(F.concat(digest, beside)), 256)
    return F.aggregate(path, leaf, up)
