import re
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrec.operators import graph
from linkrec.plans import links
from linkrec.plans.jobs import labelled_graph_job
from tests.fixtures import EDGE_SCHEMA, GRAPH, frame
from tests.oracle import assert_same


def test_size_and_degrees(spark):
    e = frame(spark, GRAPH, EDGE_SCHEMA)
    assert tuple(graph.graph_size(e).first()) == (7, 12)
    deg = {r.id: (r.in_degree, r.out_degree, r.out_rate) for r in graph.vertex_degrees(e).collect()}
    assert deg == {1: (3, 5, 1), 2: (2, 2, 1), 3: (2, 1, 0), 4: (3, 0, 0), 5: (0, 2, 0), 6: (1, 1, 1), 7: (1, 1, 1)}
    sums = graph.vertex_degrees(e).agg(F.sum("in_degree"), F.sum("out_degree")).first()
    assert tuple(sums) == (12, 12)


def test_cleaning_is_one_pass_and_keeps_isolated_survivors(spark):
    e = frame(spark, GRAPH, EDGE_SCHEMA)
    for rate in (20, 1):
        vertices, kept = graph.clean_graph(e, rate)
        assert sorted(r.id for r in vertices.collect()) == [1, 2, 3, 6, 7]
        assert Counter(tuple(r) for r in kept.collect()) == Counter(
            [(1, 2), (1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (7, 7)])
    vertices, kept = graph.clean_graph(e, 0)
    assert [r.id for r in vertices.collect()] == [3] and kept.count() == 0
    assert tuple(graph.clean_graph_counts(e, 20).first()) == (5, 7)


def test_out_rate_histogram_takes_highest_rates(spark):
    e = frame(spark, GRAPH, EDGE_SCHEMA)
    assert [tuple(r) for r in graph.out_rate_histogram(e).collect()] == [(1, 4), (0, 3)]
    assert [tuple(r) for r in graph.out_rate_histogram(e, 1).collect()] == [(1, 4)]


def test_approximate_size_is_close(spark):
    e = spark.range(0, 20000).select((F.col("id") % 5000).alias("src"), ((F.col("id") * 7) % 9000).alias("dst"))
    exact = graph.graph_size(e).first()
    approx = graph.approx_graph_size(e).first()
    assert approx.n_edges == exact.n_edges == 20000
    assert abs(approx.n_vertices - exact.n_vertices) <= 0.05 * exact.n_vertices


def _hops(edge_list):
    adj = defaultdict(set)
    for s, d in edge_list:
        adj[s].add(d)
        adj[d].add(s)
    dist = {}
    for v in list(adj):
        seen = {v: 0}
        q = deque([v])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in seen:
                    seen[y] = seen[x] + 1
                    q.append(y)
        dist[v] = seen
    return dist


def _check_laws(rows, edge_list, n, rounds):
    dist = _hops(edge_list)
    assert set(rows) == set(dist)
    for v, samples in rows.items():
        assert len(samples) == n
        assert all(s in dist[v] and dist[v][s] <= rounds for s in samples)


@pytest.mark.parametrize("edges", [
    GRAPH, [(1, 2)], [(1, 1)], [(i, (i * 7 + 3) % 50) for i in range(40)] + [(i, 0) for i in range(60)],
    [(i, i + 1) for i in range(30)] + [(30, 29)], []])
def test_link_importance_solves_its_equation(spark, edges):
    ids = sorted({v for e in edges for v in e})
    at = {v: i for i, v in enumerate(ids)}
    walk = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        walk[at[b], at[a]] += 1
    out = walk.sum(0)
    walk = np.where(out > 0, walk / np.maximum(out, 1), 1 / max(len(ids), 1))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * walk, np.full(len(ids), 0.15 / max(len(ids), 1)))
    got = {r.id: r["rank"] for r in graph.link_importance(frame(spark, edges, EDGE_SCHEMA)).collect()}
    assert sorted(got) == ids
    assert all(abs(got[v] - want[at[v]]) <= 0.01 * want[at[v]] for v in ids)


def test_labelled_graph_equals_the_clean_graph(spark, small_tables):
    nodes = links.labelled_article_graph(spark, small_tables)
    numbers = sorted(r.node for r in nodes.collect())
    assert numbers == list(range(len(numbers))) and numbers
    assert_same(nodes.drop("node"), small_tables, links.LABELLED_PAGES_SQL)
