"""Triangles, cores and redirect chains on small made-up graphs."""

import random

from linkrec.operators import links


def peeled(edges):
    """Core numbers by removing the vertex with fewest neighbours again and again."""
    near = {v: set() for e in edges for v in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for u in near.pop(v):
            near[u].discard(v)
    return core


def graphs():
    draw = random.Random(4)
    dense = [(draw.randrange(12), draw.randrange(12)) for _ in range(60)]
    sparse = [(draw.randrange(20, 90), draw.randrange(20, 90)) for _ in range(110)]
    chain = [(i, i + 1) for i in range(200, 225)]
    return dense + sparse + chain + [(3, 40), (300, 300), *((400, i) for i in range(401, 440))]


def test_redirect_chains_of_any_length(spark):
    # Pages 1 to 70 redirect to the next; 71 is an article. 80 and 81 form a loop that 82 leads into; 83 is broken.
    pages = [(i, 0, f"P{i}", i != 71) for i in (*range(1, 72), 80, 81, 82, 83, 84, 85)] + [(99, 0, "P71", False), (86, 1, "T", True)]
    to = {**{i: i + 1 for i in range(1, 71)}, 80: 81, 81: 80, 82: 80, 83: 500, 84: 83}
    redirects = [(i, 0, f"P{t}") for i, t in to.items()] + [(85, 1, "P71")]
    got = {r.page_id: (r.outcome, r.final_id, r.hops) for r in links.final_targets(
        spark.createDataFrame(redirects, "page_id bigint, ns int, title string"),
        spark.createDataFrame(pages, "page_id bigint, ns int, title string, is_redirect boolean")).collect()}
    want = {i: ("article", 71, 71 - i) for i in range(1, 71)}
    want |= {i: ("loop", None, None) for i in (80, 81, 82)} | {i: ("broken", None, None) for i in (83, 84, 85)}
    assert got == want
