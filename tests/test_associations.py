"""Jobs that relate pages, categories and parameters, against plain Python."""

from collections import Counter
from itertools import combinations

from tests import brute
from wikiflow.jobs import graph, infobox, pages
from wikiflow.operators.infobox import infobox_attributes
from wikiflow.operators.links import clicks_from


def parameters(line):
    """Title, template, position, name and value of each infobox parameter, read character by character."""
    match = brute.NAMED.search(line)
    if not match:
        return []
    at = line.index("{{", match.end(1)) + 2
    pieces, depth = [[None, ""]], 0
    while at < len(line):
        two, one = line[at:at + 2], line[at]
        if two in ("{{", "[[", "}}", "]]"):
            depth += 1 if two in ("{{", "[[") else -1
            if depth < 0:
                break
            pieces[-1][1] += two
            at += 2
            continue
        if depth == 0 and one == "|":
            pieces.append([None, ""])
        elif depth == 0 and one == "=" and pieces[-1][0] is None:
            pieces[-1] = [pieces[-1][1], ""]
        else:
            pieces[-1][1] += one
        at += 1
    title, template = (g.strip(brute.CONTROL) for g in match.groups())
    return [(title, template, k, name if name is None else name.strip(brute.CONTROL), value.strip(brute.CONTROL))
            for k, (name, value) in enumerate(pieces[1:], 1)]


def test_infobox_parameters_match_a_character_scan(spark, tables_dir):
    lines = [r.line for r in infobox.infobox_lines(spark, tables_dir).collect()]
    got = Counter(map(tuple, infobox.infobox_attributes(spark, tables_dir).collect()))
    assert got == Counter(row for line in lines for row in parameters(line))


def test_infobox_parameters_of_nested_and_unclosed_calls(spark):
    # lines made up for the test
    lines = ["A,{{Infobox x|a=[[b|c=d]]|{{e|f=g}}|=|h = i = j||k}} rest|l=m", "B,{{Infobox x", "C,{{Infobox x|{{{a|b}}}|c"]
    got = infobox_attributes(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert Counter(map(tuple, got)) == Counter(row for line in lines for row in parameters(line))
    assert ("A", "x", 1, "a", "[[b|c=d]]") in map(tuple, got)


def test_category_pairs(spark, tables_dir):
    records = pages.pages_table(spark, tables_dir).where("NOT malformed AND has_revision").collect()
    expected = Counter(pair for r in records for pair in combinations(sorted(set(r.categories), key=str.encode), 2))
    got = {(r.left_category, r.right_category): r.n_pages for r in pages.category_cooccurrence(spark, tables_dir).collect()}
    assert got == expected


def test_clicks(spark, small_dir):
    links = [tuple(r) for r in graph.edges(spark, small_dir).collect()]
    following = {}
    for src, dst in links:
        following.setdefault(src, set()).add(dst)
    expected, latest = dict.fromkeys({t for link in links for t in link}), {"Main Index"}
    clicks = 0
    while latest:
        expected.update(dict.fromkeys(latest, clicks))
        latest = {t for src in latest for t in following.get(src, ()) if expected[t] is None}
        clicks += 1
    assert dict(map(tuple, graph.clicks_from_page(spark, small_dir).collect())) == expected


def test_clicks_along_a_chain_and_from_an_unknown_page(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "d")], "src string, dst string")
    assert dict(map(tuple, clicks_from(edges, "a").collect())) == {"a": 0, "b": 1, "c": 2, "d": None}
    assert set(dict(map(tuple, clicks_from(edges, "z").collect())).values()) == {None}


def test_rounds_until_ranks_settle(spark, small_dir):
    history = brute.pagerank([tuple(r) for r in graph.edges(spark, small_dir).collect()], rounds=120, history=True)
    before = [dict.fromkeys(history[0], 10000.0), *history]
    changes = [max(abs(new[t] - old[t]) for t in new) for old, new in zip(before, history)]
    n = next(k for k, change in enumerate(changes, 1) if change < 1.0)
    row, = graph.pagerank_convergence(spark, small_dir).collect()
    assert row.n_rounds == n and brute.close(row.last_change, changes[n - 1], 1e-6)
    assert brute.close(row.ten_round_gap, max(abs(history[n - 1][t] - history[9][t]) for t in history[0]), 1e-6)
