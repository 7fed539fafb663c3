"""Components and triangles against plain versions. All edges are made up for these tests."""

import random
from collections import defaultdict
from itertools import combinations

from tests.oracle import assert_same
from tidewater.operators import graph, structure
from tidewater.plans import graphs


def reached(edges):
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    found = {}
    for v in {v for e in edges for v in e}:
        seen, todo = {v}, [v]
        while todo:
            new = after[todo.pop()] - seen
            seen |= new
            todo += new
        found[v] = seen
    return found


def strong_groups(edges):
    reach = reached(edges)
    return {frozenset(w for w in reach[v] if v in reach[w]) for v in reach}


def sample_edges(seed, n, m):
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)] + [(i, i + 1) for i in range(200, 212)]
    return edges + [(300, 301), (301, 300), (400, 400)]


def test_strong_components(spark):
    edges = sample_edges(1, 60, 90)
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    groups = defaultdict(set)
    for r in structure.strong_components(df).collect():
        groups[r.component].add(r.vertex)
    assert set(map(frozenset, groups.values())) == strong_groups(edges)


def test_smallest_reaching_leaves_out_what_no_label_reaches(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (5, 4), (6, 7)], "src bigint, dst bigint")
    labels = spark.createDataFrame([(1, 20), (3, 30), (5, 10), (6, None)], "vertex bigint, label bigint")
    found = structure.smallest_reaching(edges, labels)
    assert sorted(map(tuple, found.collect())) == [(1, 20), (2, 20), (3, 20), (4, 10), (5, 10)]


def plain_statistics(edges):
    edges = set(edges)
    pages = {v for e in edges for v in e}
    both = edges | {(b, a) for a, b in edges}
    linked = defaultdict(set)
    for a, b in both:
        if a != b:
            linked[a].add(b)
    inside = lambda group: sum(a in group and b in group for a, b in edges)
    best = lambda groups: max(((len(g), inside(g)) for g in groups), default=(0, 0))
    closed = {v: sum(b in linked[a] for a, b in combinations(linked[v], 2)) for v in pages}
    pairs = {v: len(linked[v]) * (len(linked[v]) - 1) // 2 for v in pages}
    return (len(pages), len(edges), *best(strong_groups(both)), *best(strong_groups(edges)), sum(closed.values()) // 3,
            sum(closed[v] / pairs[v] for v in pages if pairs[v]) / max(1, len(pages)),
            sum(closed.values()) / max(1, sum(pairs.values())))


def test_graph_statistics(spark, tmp_path):
    for name, edges in (("some", sample_edges(2, 40, 130)), ("none", [])):
        lines = [(i, f"{a}\t{b}") for i, (a, b) in enumerate(edges)] + [(-1, "# pages")]
        spark.createDataFrame(lines, "line_no bigint, line string").write.parquet(f"file://{tmp_path}/{name}/web_link_lines.parquet")
        found = tuple(graphs.graph_statistics(spark, f"file://{tmp_path}/{name}").first())
        assert all(abs(a - b) < 1e-9 for a, b in zip(found, plain_statistics(edges), strict=True)), (found, plain_statistics(edges))


def test_shared_sources_of_long_lists(spark):
    edges = {(s, d) for s, d in sample_edges(3, 40, 300) if s != d} | {(900, d) for d in range(150)}
    sources = defaultdict(set)
    for a, b in edges:
        sources[b].add(a)
    want = {(a, b, len(sources[a] & sources[b]), len(sources[a] | sources[b])) for a, b in combinations(sorted(sources), 2)
            if sources[a] & sources[b]}
    found = graph.shared_sources(spark.createDataFrame(list(edges), "src bigint, dst bigint"), tile=20)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_related_patents(spark, data_root):
    for tables in ("odd", "sf0.01"):
        assert_same(graphs.related_patents(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", graphs.RELATED_PATENTS_SQL)
