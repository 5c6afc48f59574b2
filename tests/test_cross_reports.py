"""Reports that join pages, links and ranks, checked against plain Python."""

from collections import Counter, defaultdict

from tests import brute
from wikiflow.jobs import graph, pages


def _pages(spark, tables_dir):
    chunks = spark.read.parquet(f"{tables_dir}/dump_chunks.parquet")
    return brute.pages_from_chunks(chunks.select("dump", "chunk_no", "text").collect())


def _ranks(spark, tables_dir):
    lines = [r.line for r in spark.read.parquet(f"{tables_dir}/link_lines.parquet").collect()]
    edges = brute.edges(lines)
    return edges, brute.pagerank(edges)


def test_link_targets_without_page(spark, tables_dir):
    recs = _pages(spark, tables_dir)
    titles = {p["title"] for p in recs if not p["malformed"] and p["title"] is not None}
    edges, _ = _ranks(spark, tables_dir)
    n_in, srcs = Counter(), defaultdict(set)
    for s, d in edges:
        if d not in titles:
            n_in[d] += 1
            srcs[d].add(s)
    got = {r.title: (r.n_in_links, r.n_sources) for r in graph.link_targets_without_page(spark, tables_dir).collect()}
    assert got == {d: (n_in[d], len(srcs[d])) for d in n_in}


def test_repeated_page_titles(spark, tables_dir):
    recs = [p for p in _pages(spark, tables_dir) if not p["malformed"] and p["title"] is not None]
    n, dumps = Counter(p["title"] for p in recs), defaultdict(set)
    for p in recs:
        dumps[p["title"]].add(p["dump"])
    got = {r.title: (r.n_records, r.n_dumps) for r in pages.repeated_page_titles(spark, tables_dir).collect()}
    assert got == {t: (c, len(dumps[t])) for t, c in n.items() if c >= 2}


def test_category_rank_totals_and_top_pages(spark, tables_dir):
    recs = _pages(spark, tables_dir)
    _, ranks = _ranks(spark, tables_dir)
    pairs = {(c, p["title"]) for p in recs
             if not p["malformed"] and p["has_revision"] and p["title"] is not None for c in p["categories"]}
    by_cat = defaultdict(set)
    for c, t in pairs:
        by_cat[c].add(t)
    got = {r.category: r for r in graph.category_rank_totals(spark, tables_dir).collect()}
    assert got.keys() == by_cat.keys()
    for c, ts in by_cat.items():
        ranked = [t for t in ts if t in ranks]
        r = got[c]
        assert (r.n_titles, r.n_ranked) == (len(ts), len(ranked))
        if ranked:
            assert brute.close(r.rank_sum, sum(ranks[t] for t in ranked))
            assert r.top_title == min(ranked, key=lambda t: (-ranks[t], t))
        else:
            assert r.rank_sum is None and r.top_title is None
    top = sorted(ranks.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    cats = defaultdict(set)
    for p in recs:
        if not p["malformed"] and p["has_revision"]:
            cats[p["title"]].update(p["categories"])
    got_top = graph.top_pages_with_categories(spark, tables_dir).orderBy("position").collect()
    assert [(r.position, r.title) for r in got_top] == [(i + 1, t) for i, (t, _) in enumerate(top)]
    assert all(r.categories == sorted(cats.get(r.title, set())) for r in got_top)


def _reason(p, require=("revision", "timestamp", "title")):
    if p["malformed"]:
        return "malformed"
    if "revision" in require and not p["has_revision"]:
        return "missing_revision"
    if "timestamp" in require and p["revision_ts"] is None:
        return "missing_timestamp"
    if "title" in require and p["title"] is None:
        return "missing_title"
    return None


def _age(ts, as_of):
    import datetime as dt
    import re
    day = ts.split("T", 1)[0]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", day):
        return None
    y, m, d = map(int, day.split("-"))
    try:
        return (as_of - dt.date(y, m, d)).days
    except ValueError:
        return None


def test_page_level_reports(spark, tables_dir):
    recs = _pages(spark, tables_dir)
    got = {(r.dump, r.start): r.reason for r in pages.page_rejects(spark, tables_dir).collect()}
    assert got == {(p["dump"], p["start"]): _reason(p) for p in recs if _reason(p)}
    q = {r.dump: r for r in pages.dump_quality_summary(spark, tables_dir).collect()}
    for dump in {p["dump"] for p in recs}:
        mine = [p for p in recs if p["dump"] == dump]
        reasons = Counter(_reason(p) for p in mine)
        assert (q[dump].n_records, q[dump].n_malformed, q[dump].n_usable) == (
            len(mine), reasons["malformed"], reasons[None])
    with_rev = [p for p in recs if _reason(p, ("revision",)) is None]
    hist = Counter(len(p["crosslanguages"]) for p in with_rev)
    assert {r.n_crosslanguages: r.n_pages for r in pages.crosslanguage_per_page(spark, tables_dir).collect()} == hist
    titled = [p for p in recs if _reason(p, ("revision", "title")) is None]
    index = defaultdict(list)
    for p in titled:
        for c in p["categories"]:
            index[c].append(p["title"])
    assert {r.category: r.titles for r in pages.category_titles_index(spark, tables_dir).collect()} == \
        {c: sorted(ts) for c, ts in index.items()}


def test_age_profiles(spark, tables_dir):
    recs = [p for p in _pages(spark, tables_dir) if _reason(p) is None]
    as_of = pages.DUMP_DATE
    bucket = {(p["dump"], p["start"]): brute.age_bucket(_age(p["revision_ts"], as_of)) for p in recs}
    profile = Counter((c, bucket[(p["dump"], p["start"])]) for p in recs for c in p["categories"])
    got = {(r.category, r.age_bucket): r.n for r in pages.category_age_profile(spark, tables_dir).collect()}
    assert got == dict(profile)
    _, ranks = _ranks(spark, tables_dir)
    pairs = {(bucket[(p["dump"], p["start"])], p["title"]) for p in recs}
    per = defaultdict(set)
    for b, t in pairs:
        per[b].add(t)
    got = {r.age_bucket: r for r in graph.age_bucket_rank_totals(spark, tables_dir).collect()}
    assert got.keys() == per.keys()
    for b, ts in per.items():
        ranked = [t for t in ts if t in ranks]
        assert (got[b].n_titles, got[b].n_ranked) == (len(ts), len(ranked))
        if ranked:
            assert brute.close(got[b].rank_sum, sum(ranks[t] for t in ranked))
