"""Graph analyses against reference SQL, and searches against a plain breadth-first search."""

from collections import defaultdict

import numpy as np
import pytest

from tests.oracle import assert_same, duckdb_frame
from tidewater.operators import graph
from tidewater.plans import graphs as G
from tidewater.session import work_dir

CASES = [
    (G.edge_scan, G.EDGE_SCAN_SQL),
    (G.edge_file_profile, G.EDGE_FILE_PROFILE_SQL),
    (G.in_degree, G.IN_DEGREE_SQL),
    (G.degree_distribution, G.DEGREE_DISTRIBUTION_SQL),
    (G.top_destinations, G.TOP_DESTINATIONS_SQL),
    (G.edge_import, G.EDGE_IMPORT_SQL),
    (G.neighbors, G.NEIGHBORS_SQL),
    (G.top_cited, G.TOP_CITED_SQL),
    (G.patent_disruption, G.PATENT_DISRUPTION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_odd_rows(spark, data_root, fn, sql):
    odd = data_root + "/odd"
    assert_same(fn(spark, odd), odd, sql)


def _levels(adj, source):
    """Plain BFS: hop count and lexicographically smallest shortest path per vertex."""
    best = {source: (0, (source,))}
    frontier = [source]
    while frontier:
        nxt = {}
        for u in frontier:
            for v in adj[u]:
                if v in best:
                    continue
                cand = best[u][1] + (v,)
                if v not in nxt or cand < nxt[v]:
                    nxt[v] = cand
        for v, path in nxt.items():
            best[v] = (len(path) - 1, path)
        frontier = list(nxt)
    return best


def _web_adjacency(tables, both_ways):
    edges = duckdb_frame(tables, G.EDGE_SCAN_SQL)
    adj = defaultdict(set)
    for s, d in zip(edges["src"], edges["dst"]):
        if s != d:
            adj[int(s)].add(int(d))
            if both_ways:
                adj[int(d)].add(int(s))
    return edges, adj


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_hops_from_vertex(spark, data_root, where):
    tables = f"{data_root}/{where}"
    edges, adj = _web_adjacency(tables, False)
    want = {v: h for v, (h, _) in _levels(adj, int(edges["src"].min())).items()}
    got = {r["vertex"]: r["hops"] for r in G.hops_from_vertex(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_shortest_path_undirected(spark, data_root, where):
    tables = f"{data_root}/{where}"
    edges, adj = _web_adjacency(tables, True)
    ids = set(edges["src"]).union(edges["dst"])
    lo, hi = int(min(ids)), int(max(ids))
    best = _levels(adj, lo)
    got = [(r["source"], r["target"], r["hops"], tuple(r["path"])) for r in
           G.shortest_path_undirected(spark, tables).collect()]
    want = [(lo, hi, best[hi][0], best[hi][1])] if hi in best else []
    assert got == want


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_shortest_citation_paths(spark, data_root, where):
    tables = f"{data_root}/{where}"
    cites = duckdb_frame(tables, "SELECT DISTINCT citing, cited FROM citations")
    adj = defaultdict(set)
    for s, d in zip(cites["citing"], cites["cited"]):
        if s != d:
            adj[int(s)].add(int(d))
    source = int(cites["citing"].max())
    best = _levels(adj, source)
    want = sorted((source, t, best[t][0], best[t][1]) for t in range(100000, 100020) if t in best)
    got = sorted((r["source"], r["target"], r["hops"], tuple(r["path"])) for r in
                 G.shortest_path(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_page_rank(spark, data_root, where):
    tables = f"{data_root}/{where}"
    edges = duckdb_frame(tables, f"SELECT DISTINCT src, dst FROM ({G.EDGE_SCAN_SQL})")
    ids = np.unique(edges[["src", "dst"]].to_numpy())
    src, dst = (np.searchsorted(ids, edges[c]) for c in ("src", "dst"))
    out = np.bincount(src, minlength=len(ids))
    want = np.full(len(ids), 1 / len(ids))
    for _ in range(300):
        received = np.bincount(dst, want[src] / out[src], minlength=len(ids))
        want = 0.15 / len(ids) + 0.85 * (received + want[out == 0].sum() / len(ids))
    got = {r["vertex"]: r["rank"] for r in G.page_rank(spark, tables).collect()}
    assert sorted(got) == ids.tolist()
    ranks = np.array([got[v] for v in ids.tolist()])
    assert np.all(np.abs(ranks - want) <= 1e-3 * want)
    assert abs(ranks.sum() - 1) < 1e-9 and ranks.min() >= 0.15 / len(ids)


def test_page_rank_of_traps_and_of_nothing(spark):
    # 1 links to itself only, 2 and 3 to each other, 4 feeds both, 5 is a dead end.
    edges = spark.createDataFrame([(1, 1), (2, 3), (3, 2), (4, 1), (4, 2), (4, 5)], "src bigint, dst bigint")
    got = {r["vertex"]: r["rank"] for r in graph.page_rank(edges).collect()}
    jump = 0.03 + 0.17 * got[5]
    assert got[4] == pytest.approx(jump, rel=1e-3)
    assert got[1] == pytest.approx((jump + 0.85 * got[4] / 3) / 0.15, rel=1e-3)
    assert graph.page_rank(edges.where("false")).count() == 0


def test_page_rank_leaves_settled_pages_alone(spark, monkeypatch):
    # Two pages link to each other; the others link to one of them and receive nothing.
    edges = spark.createDataFrame([(1, 2), (2, 1)] + [(v, 1) for v in range(10, 110)], "src bigint, dst bigint")
    folders = []
    monkeypatch.setattr(graph, "work_dir", lambda spark, name: folders.append(work_dir(spark, name)) or folders[-1])
    assert graph.page_rank(edges).count() == 102
    later = spark.read.parquet(folders[-1]).where("step > 0")
    assert {r["vertex"] for r in later.select("vertex").distinct().collect()} == {1, 2}
