"""Link-graph analyses: the web-link dump and the patent citation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import graph, structure
from tidewater.operators.components import components
from tidewater.operators.joins import materialize
from tidewater.session import work_dir
from tidewater.sources import edges as edge_files
from tidewater.sources.tables import read_table

CLASSICS = (100000, 100019)
NEIGHBOR_QUERY = (100000, 100009)


def web_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_link_lines")


def web_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges of the web-link dump, one row per edge line."""
    return edge_files.edges_of(web_lines(spark, tables_dir))


def citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation edges ``citing -> cited`` as ``(line_no, src, dst)``."""
    cites = read_table(spark, tables_dir, "citations")
    return cites.select("line_no", F.col("citing").alias("src"), F.col("cited").alias("dst"))


def id_range(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Query vertices ``lo..hi``: a fixed-size parameter list."""
    return spark.range(lo, hi + 1).select(F.col("id").alias("vertex"))


def edge_scan_job(lines: DataFrame, edges_path: str, quarantine_path: str) -> None:
    """Write the edge table and the quarantine of malformed lines."""
    classified = materialize(edge_files.classify_lines(lines))
    classified.where(F.col("kind") == "malformed").select("line_no", "line").write.mode("overwrite").parquet(
        quarantine_path)
    classified.where(F.col("kind") == "edge").select("line_no", "src", "dst").write.mode("overwrite").parquet(
        edges_path)


def edge_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the web-link dump into an edge table; malformed lines go to a quarantine table."""
    root = work_dir(spark, "edge-scan")
    edge_scan_job(web_lines(spark, tables_dir), f"{root}/edges", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/edges")


def edge_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line kinds, distinct links, self links and pages of the web-link dump."""
    classified = edge_files.classify_lines(web_lines(spark, tables_dir))
    kinds = classified.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "comment").cast("bigint").alias("n_comment"),
        F.count_if(F.col("kind") == "blank").cast("bigint").alias("n_blank"),
        F.count_if(F.col("kind") == "malformed").cast("bigint").alias("n_malformed"),
        F.count_if(F.col("kind") == "edge").cast("bigint").alias("n_edge_lines"))
    edges = classified.where(F.col("kind") == "edge")
    distinct = graph.distinct_edges(edges).agg(
        F.count(F.lit(1)).alias("n_distinct_edges"),
        F.count_if(F.col("src") == F.col("dst")).cast("bigint").alias("n_self_loops"))
    n_vertices = graph.vertices(edges).agg(F.count(F.lit(1)).alias("n_vertices"))
    # Three one-row aggregates side by side.
    return kinds.crossJoin(distinct).crossJoin(n_vertices)


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree of every page over distinct links, pages nobody links to included."""
    return graph.in_degree(web_edges(spark, tables_dir)).select("vertex", "in_degree")


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pages have each in-degree, zeros included."""
    return graph.degree_distribution(graph.in_degree(web_edges(spark, tables_dir)))


def top_destinations(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most linked-to pages; the distinct edge table is cached for the passes over it."""
    edges = graph.distinct_edges(web_edges(spark, tables_dir)).cache()
    top = graph.top_by_degree(graph.in_degree(edges), k)
    return top.select("rank", "vertex", "in_degree")


def edge_import_job(cites: DataFrame, n: int, edges_path: str, vertices_path: str) -> DataFrame:
    """The first ``n`` citation lines as an edge table, plus the table of their distinct patents."""
    first = cites.orderBy("line_no").limit(n).select("line_no", "citing", "cited")
    first = materialize(first)
    first.write.mode("overwrite").parquet(edges_path)
    first.select(F.explode(F.array("citing", "cited")).alias("patent")).distinct().write.mode(
        "overwrite").parquet(vertices_path)
    return first


def edge_import(spark: SparkSession, tables_dir: str, n: int = 5000) -> DataFrame:
    """Import the first ``n`` citation lines as edge and patent tables; returns the edges."""
    root = work_dir(spark, "edge-import")
    edge_import_job(read_table(spark, tables_dir, "citations"), n, f"{root}/edges", f"{root}/vertices")
    return spark.read.parquet(f"{root}/edges")


def neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who cites and who is cited by patents 100000..100009."""
    return graph.neighbors(citation_edges(spark, tables_dir), id_range(spark, *NEIGHBOR_QUERY))


def top_cited(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most cited patents with raw and normalised in-degree."""
    degrees = graph.in_degree(citation_edges(spark, tables_dir)).withColumnRenamed("vertex", "patent")
    degrees = materialize(degrees)
    n = degrees.agg(F.count(F.lit(1)).alias("_n"))
    top = graph.top_by_degree(degrees, k, "patent")
    # One row on the right: the vertex count.
    out = top.crossJoin(F.broadcast(n))
    return out.select("rank", "patent", "in_degree", (F.col("in_degree") / (F.col("_n") - 1)).alias("centrality"))


def related_patents(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every cited patent, the ``k`` patents whose citing patents are most alike, by shared ones over all."""
    edges = materialize(graph.distinct_edges(citation_edges(spark, tables_dir)).where("src != dst"), "citations")
    pairs = graph.shared_sources(edges).withColumn("similarity", F.col("n_common") / F.col("n_either"))
    related = lambda patent, other: F.struct(F.col(patent).alias("patent"), F.col(other).alias("related"), "n_common", "similarity")
    both = pairs.select(F.inline(F.array(related("a", "b"), related("b", "a"))))
    best = Window.partitionBy("patent").orderBy(F.desc("similarity"), F.desc("n_common"), "related")
    # Spark keeps k rows of each patent before it shuffles them.
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "patent", "rank", "related", "n_common", "similarity")


def patent_disruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether patents displaced the work they build on (1) or reinforced it (-1), by what their citers also cite."""
    edges = materialize(graph.distinct_edges(citation_edges(spark, tables_dir)).where("src != dst"), "citations")
    end = lambda vertex, citers, references: F.struct(
        F.col(vertex).alias("patent"), F.lit(citers).alias("citers"), F.lit(references).alias("references"))
    known = edges.select(F.inline(F.array(end("dst", 1, 0), end("src", 0, 1)))).groupBy("patent").agg(
        F.sum("citers").alias("n_citers"), F.sum("references").alias("_references")).where("n_citers > 0 and _references > 0")
    shared = structure.bypassed(edges).groupBy(F.col("dst").alias("patent")).agg(F.count("*").alias("n_shared"))
    both = known.join(shared, "patent", "left").select("patent", "n_citers", F.coalesce("n_shared", F.lit(0)).alias("n_shared"))
    return both.withColumn("disruption", (F.col("n_citers") - 2 * F.col("n_shared")) / F.col("n_citers"))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of the web-link dump with its rank by incoming links, weighted by the linking pages' ranks."""
    return graph.page_rank(web_edges(spark, tables_dir))


def _largest(edges: DataFrame, members: DataFrame, prefix: str) -> DataFrame:
    """One row: vertices and edges of the largest component of ``members(vertex, component)``, by vertices, then edges."""
    of = lambda end: members.select(F.col("vertex").alias(end), F.col("component").alias(f"_{end}"))
    inside = edges.join(of("src"), "src").join(of("dst"), "dst").where("_src = _dst").select(F.col("_src").alias("component"))
    size = members.select("component", F.lit(1).alias("v"), F.lit(0).alias("e")).unionByName(
        inside.select("component", F.lit(0).alias("v"), F.lit(1).alias("e"))).groupBy("component").agg(
        F.sum("v").alias("v"), F.sum("e").alias("e"))
    best = size.agg(F.max(F.struct("v", "e")).alias("best"))
    return best.select(*(F.coalesce(f"best.{c}", F.lit(0)).alias(f"{prefix}_{name}") for c, name in (("v", "vertices"), ("e", "edges"))))


def graph_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the web-link graph, its largest weak and strong components, its triangles and how clustered it is."""
    edges = materialize(graph.distinct_edges(web_edges(spark, tables_dir)), "edges")
    pages = materialize(graph.vertices(edges), "pages")
    links = materialize(edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                        .distinct(), "links")
    weak = pages.join(components(links).withColumnRenamed("node", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component"))
    strong = materialize(structure.strong_components(edges, largest_only=True), "strong")
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    closed = structure.triangles(links).agg(
        F.coalesce(F.sum("triangles"), F.lit(0)).alias("_corners"), F.coalesce(F.sum(pairs), F.lit(0.0)).alias("_pairs"),
        F.coalesce(F.sum(F.when(F.col("degree") > 1, F.col("triangles") / pairs)), F.lit(0.0)).alias("_shares"))
    # One-row aggregates side by side.
    all_ = pages.agg(F.count("*").alias("n_vertices")).crossJoin(edges.agg(F.count("*").alias("n_edges")))
    all_ = all_.crossJoin(_largest(edges, weak, "wcc")).crossJoin(_largest(edges, strong, "scc")).crossJoin(closed)
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return all_.select("n_vertices", "n_edges", "wcc_vertices", "wcc_edges", "scc_vertices", "scc_edges",
                       (F.col("_corners") / 3).cast("bigint").alias("n_triangles"),
                       share("_shares", "n_vertices").alias("avg_clustering"), share("_corners", "_pairs").alias("closed_share"))


def hops_from_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hop distance from the smallest source page to every page it reaches."""
    edges = web_edges(spark, tables_dir)
    source = edges.agg(F.min("src").alias("vertex"))
    return graph.bfs(edges, source).select("vertex", F.col("hops").cast("int"))


def shortest_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest directed citation paths from the largest citing patent to the classics."""
    edges = citation_edges(spark, tables_dir)
    source = edges.agg(F.max("src").alias("vertex"))
    targets = id_range(spark, *CLASSICS)
    reached = graph.bfs(edges, source, with_paths=True, targets=targets)
    hit = reached.join(F.broadcast(targets), "vertex")
    return hit.select(F.col("path").getItem(0).alias("source"), F.col("vertex").alias("target"),
                      F.col("hops").cast("int"), "path")


def shortest_path_undirected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest link path between the smallest and the largest page, either direction."""
    edges = web_edges(spark, tables_dir)
    ends = graph.vertices(edges).agg(F.min("vertex").alias("lo"), F.max("vertex").alias("hi"))
    ends = materialize(ends)
    source = ends.select(F.col("lo").alias("vertex"))
    target = ends.select(F.col("hi").alias("vertex"))
    reached = graph.bfs(graph.undirected(edges), source, with_paths=True, targets=target)
    hit = reached.join(F.broadcast(target), "vertex")
    return hit.select(F.col("path").getItem(0).alias("source"), F.col("vertex").alias("target"),
                      F.col("hops").cast("int"), "path")


# Reference SQL (DuckDB dialect, tables as views of the same names); the tests
# compare the Spark plans with it. Searches (hops and paths) are checked against
# a breadth-first search written out in the tests instead.
_WEB_EDGES_SQL = r"""
WITH t AS (SELECT line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS text FROM web_link_lines),
k AS (SELECT line_no, text, regexp_split_to_array(text, '[ \t]+') AS tok FROM t),
c AS (SELECT line_no,
        CASE WHEN text = '' THEN 'blank' WHEN starts_with(text, '#') THEN 'comment'
             WHEN len(tok) = 2 AND regexp_matches(tok[1], '^[0-9]+$') AND regexp_matches(tok[2], '^[0-9]+$')
                  AND try_cast(tok[1] AS BIGINT) IS NOT NULL AND try_cast(tok[2] AS BIGINT) IS NOT NULL
             THEN 'edge' ELSE 'malformed' END AS kind, tok FROM k),
e AS (SELECT line_no, CAST(tok[1] AS BIGINT) AS src, CAST(tok[2] AS BIGINT) AS dst FROM c WHERE kind = 'edge'),
d AS (SELECT DISTINCT src, dst FROM e),
deg AS (SELECT vertex, CAST(sum(c) AS BIGINT) AS in_degree
        FROM (SELECT dst AS vertex, 1 AS c FROM d UNION ALL SELECT src, 0 FROM d) GROUP BY vertex)
"""

EDGE_SCAN_SQL = _WEB_EDGES_SQL + "SELECT * FROM e"

EDGE_FILE_PROFILE_SQL = _WEB_EDGES_SQL + """
SELECT (SELECT count(*) FROM c) AS n_lines,
       (SELECT count(*) FROM c WHERE kind = 'comment') AS n_comment,
       (SELECT count(*) FROM c WHERE kind = 'blank') AS n_blank,
       (SELECT count(*) FROM c WHERE kind = 'malformed') AS n_malformed,
       (SELECT count(*) FROM c WHERE kind = 'edge') AS n_edge_lines,
       (SELECT count(*) FROM d) AS n_distinct_edges,
       (SELECT count(*) FROM d WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM deg) AS n_vertices"""

IN_DEGREE_SQL = _WEB_EDGES_SQL + "SELECT vertex, in_degree FROM deg"

DEGREE_DISTRIBUTION_SQL = _WEB_EDGES_SQL + "SELECT in_degree, count(*) AS n_vertices FROM deg GROUP BY in_degree"

TOP_DESTINATIONS_SQL = _WEB_EDGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, vertex) AS INTEGER) AS rank, vertex, in_degree
FROM deg ORDER BY in_degree DESC, vertex LIMIT 50"""

EDGE_IMPORT_SQL = "SELECT line_no, citing, cited FROM citations ORDER BY line_no LIMIT 5000"

_CITES_SQL = """
WITH d AS (SELECT DISTINCT citing, cited FROM citations),
deg AS (SELECT patent, CAST(sum(c) AS BIGINT) AS in_degree
        FROM (SELECT cited AS patent, 1 AS c FROM d UNION ALL SELECT citing, 0 FROM d) GROUP BY patent)
"""

NEIGHBORS_SQL = _CITES_SQL + """
SELECT cited AS vertex, citing AS neighbor, 'in' AS direction FROM d WHERE cited BETWEEN 100000 AND 100009
UNION ALL
SELECT citing, cited, 'out' FROM d WHERE citing BETWEEN 100000 AND 100009"""

TOP_CITED_SQL = _CITES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, patent) AS INTEGER) AS rank, patent, in_degree,
       in_degree / ((SELECT count(*) FROM deg) - 1) AS centrality
FROM deg ORDER BY in_degree DESC, patent LIMIT 10"""


RELATED_PATENTS_SQL = """
WITH d AS (SELECT DISTINCT citing, cited FROM citations WHERE citing <> cited),
n AS (SELECT cited, count(*) AS n FROM d GROUP BY cited),
p AS (SELECT x.cited AS patent, y.cited AS related, count(*) AS n_common
      FROM d x JOIN d y ON x.citing = y.citing AND x.cited <> y.cited GROUP BY ALL),
s AS (SELECT p.*, n_common / (a.n + b.n - n_common) AS similarity
      FROM p JOIN n a ON a.cited = patent JOIN n b ON b.cited = related)
SELECT patent, CAST(row_number() OVER (PARTITION BY patent ORDER BY similarity DESC, n_common DESC, related) AS INTEGER) AS rank,
       related, n_common, similarity FROM s QUALIFY rank <= 5"""

PATENT_DISRUPTION_SQL = """
WITH d AS (SELECT DISTINCT citing, cited FROM citations WHERE citing <> cited),
n AS (SELECT cited AS patent, count(*) AS n_citers FROM d WHERE cited IN (SELECT citing FROM d) GROUP BY cited),
s AS (SELECT c.cited AS patent, count(DISTINCT c.citing) AS n_shared
      FROM d c JOIN d r ON c.cited = r.citing JOIN d b ON b.citing = c.citing AND b.cited = r.cited GROUP BY c.cited)
SELECT patent, n_citers, coalesce(n_shared, 0) AS n_shared,
       (n_citers - 2 * coalesce(n_shared, 0)) / n_citers AS disruption FROM n LEFT JOIN s USING (patent)"""
