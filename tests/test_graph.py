"""Graph queries against brute-force solutions over the collected route table."""

import os

import numpy as np

from faretrail.operators import graph
from faretrail.plans import jobs


def _edges(spark, data):
    s = jobs.silver(spark, data)
    return [(r["src"], r["dst"], r["w"]) for r in graph.route_weights(s).collect()], s


def test_flow_rank_is_the_fixed_point(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    edges, silver = _edges(spark, data)
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    # r = 0.15/n + 0.85 P^T r, solved directly.
    a = np.eye(n) - 0.85 * p.T
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r["LocationID"]: r["flow_rank"] for r in graph.zone_flow_rank(silver).collect()}
    assert len(got) == n
    for z, i in idx.items():
        assert abs(got[z] - exact[i]) <= 1e-6 * exact[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    edges, silver = _edges(spark, data)
    nodes = {u for u, _, _ in edges} | {v for _, v, _ in edges}
    both = {}
    for u, v, w in edges:
        if u != v:
            key = (min(u, v), max(u, v))
            both[key] = both.get(key, 0) + w
    parent = {z: z for z in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), w in both.items():
        if w >= 5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for z in nodes:
        groups.setdefault(find(z), []).append(z)
    expected = {z: (min(g), len(g)) for g in groups.values() for z in g}
    got = {r["LocationID"]: (r["component_id"], r["component_size"]) for r in graph.route_graph_components(silver, min_trips=5).collect()}
    assert got == expected
