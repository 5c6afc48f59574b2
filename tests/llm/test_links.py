"""Similarity joins against brute force over small tables."""

import math
import random

import numpy as np

from wikiflow.llm import near_duplicates as near
from wikiflow.llm.components import connected_components
from wikiflow.llm.metric_join import similar_vectors


def plain_components(ids, linked):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def test_components(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)] + [(500, 500)]
    want = plain_components({i for p in links for i in p}, links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in want.items() if any(i in p and p[0] != p[1] for p in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def documents():
    """Made up for the test: groups of copies changed by a few words each, and odd rows."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(500)]
    rows = []
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([4, 30, 90, 200]))
        for _ in range(14):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(rng.choice([" ", "\n", "  \t"]).join(words).title() if rng.random() < 0.2 else " ".join(words))
    rows += ["", None, " \n", "one", "One", "one two", "long " * 30_000]
    return [(3 * i + 1, t, i) for i, t in enumerate(rows)]


def check_documents(spark, size, percent):
    rows = documents()
    sets = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = plain_components(sets, linked)
    docs = spark.createDataFrame([*rows, (None, "one", 0)], "doc_id long, text string, component long").repartition(3)
    got = [r for r in near.near_duplicates(docs, size, percent).collect() if r.doc_id is not None]
    assert len(set(want.values())) < len(rows) - 40
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)


def test_documents_match_brute_force(spark):
    check_documents(spark, 3, 85)


def test_large_nodes_branch_on(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE", 6)
    monkeypatch.setattr(near, "LEVELS", 3)
    check_documents(spark, 5, 80)


def test_no_documents(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_match_brute_force(spark):
    # made up for the test: clusters, equal and scaled vectors, unusable ones
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=8)
        for _ in range(12):
            rows.append(((centre + rng.normal(size=8) * rng.choice([0, 0.1, 0.2, 0.3])).astype(np.float32).tolist(), int(rng.integers(0, 2))))
    rows += [(rows[0][0], 0), (rows[0][0], 0), ([2 * x for x in rows[0][0]], 0), (None, 0), ([], 0), ([0.0] * 8, 0), ([0.0] * 8, 0),
             ([math.nan] * 8, 1), ([math.inf] + [0.0] * 7, 1), ([None] + [1.0] * 7, 1), (rows[0][0], None), ([1.0, 2.0], 0), ([2.0, 4.0], 0)]
    rows = [(5 * i, v, label, "x") for i, (v, label) in enumerate(rows)]
    good = {i: (np.array(v, float) / np.linalg.norm(np.array(v, float)), label) for i, v, label, _ in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a, (x, k) in good.items() for b, (y, m) in good.items() if a < b and k == m and len(x) == len(y) and x @ y >= 0.93]
    want = plain_components([r[0] for r in rows], linked)
    degree = {i: sum(i in p for p in linked) for i in want}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, copies string").repartition(3)
    for block in (2048, 20):
        got = similar_vectors(vectors, block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (degree[i], c, i == c) for i, c in want.items()}
        assert len(got) == len(rows) and sum(degree.values()) > 200
    assert similar_vectors(vectors.limit(0)).count() == 0
