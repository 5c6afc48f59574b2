"""Regions of the link graph against sets of reachable pages in plain Python."""

from collections import defaultdict

import pytest

from wikiflow.jobs import graph
from wikiflow.operators.regions import link_regions


def reach(edges):
    onward = defaultdict(set)
    for a, b in edges:
        onward[a].add(b)
    found = {}
    for start in {t for edge in edges for t in edge}:
        seen, todo = {start}, [start]
        while todo:
            new = onward[todo.pop()] - seen
            seen |= new
            todo += new
        found[start] = seen
    return found


def expected(edges):
    after = reach(edges)
    groups = {t: frozenset(u for u in own if t in after[u]) for t, own in after.items()}
    if not groups:
        return {}
    least = lambda titles: min(titles, key=str.encode)
    core = min(set(groups.values()), key=lambda g: (-len(g), least(g).encode()))
    one = least(core)
    region = lambda t: "core" if t in core else "in" if one in after[t] else "out" if t in after[one] else "apart"
    return {t: (least(g), region(t)) for t, g in groups.items()}


def check(found, edges):
    rows = found.collect()
    assert {r.title: (r.group_title, r.region) for r in rows} == expected(edges)
    assert len(rows) == len({r.title for r in rows})


def test_regions_of_tables(spark, tables_dir):
    edges = list(map(tuple, graph.edges(spark, tables_dir).collect()))
    check(graph.link_graph_regions(spark, tables_dir), edges)


@pytest.mark.parametrize("text", [
    "", "aa", "ab ba cd dc", "ab bc cd", "hh ah bh ch hi hj hk xy yz zx",  # a hub that is not in the largest group
    "ab bc ca cd de ed ef fg gf bx xy yx pq qp pa zé éz zp ab ab gg",
])
def test_small_graphs(spark, text):
    # made up for the test: two letters are one link
    edges = [tuple(pair) for pair in text.split()]
    check(link_regions(spark.createDataFrame(edges, "src string, dst string")), edges)
