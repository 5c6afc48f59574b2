from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from wikiflow.jobs import graph as jobs
from wikiflow.jobs import state as state_jobs
from wikiflow.operators import pagerank as PR
from wikiflow.operators.links import degrees, graph_summary, parse_edges
from wikiflow.operators.rankings import (format_state, merge_rankings, number_runs, parse_rankings,
                                         parse_state, rank_groups)

# edge-list lines made up for the test, including a duplicate, an empty
# field, a self-loop and a line with one field
EDGE_LINES = ["A,B", "A, B", "A,C,A,D", "B,,C", "C,A", "E,A", "F,F", "G"]


def lines_df(spark, lines, extra=None):
    if extra:
        return spark.createDataFrame([(e, x) for e, x in zip(extra, lines)], "run string, line string")
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_golden_edges_and_ranks(spark):
    edges = parse_edges(lines_df(spark, EDGE_LINES))
    assert sorted(map(tuple, edges.collect())) == sorted(brute.edges(EDGE_LINES))
    assert edges.count() == 8
    ranks = {r.title: r.rank for r in PR.pagerank(edges, rounds=10).collect()}
    expected = {"A": 10487.0388, "B": 5985.5902, "C": 8840.3520, "D": 3742.7951, "E": 1500, "F": 10000}
    assert ranks.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(ranks[k] - v) < 1e-3
    one = {r.title: r.rank for r in PR.pagerank(edges, rounds=1).collect()}
    assert one == pytest.approx({"A": 18500, "B": 5750, "C": 12125, "D": 3625, "E": 1500, "F": 10000})
    top = PR.top_pages(PR.pagerank(edges, rounds=10), 3).collect()
    assert [r.title for r in top] == ["A", "F", "C"] and [r.position for r in top] == [1, 2, 3]
    groups = rank_groups(PR.pagerank(edges, rounds=10)).orderBy("position").collect()
    assert [g.rank_int for g in groups] == [10487, 10000, 8840, 5985, 3742, 1500]
    assert [g.position for g in groups] == [1, 2, 3, 4, 5, 6]


def test_state_lines(spark):
    lines = ["A ,\t18500.0  ,B  ,B  ,C  ,D  ", "D ,\t3625.0  ", "X,oops,A", "Y,1e3", "Z,NaN,A", "Q,1.5d"]
    got = [tuple(r) for r in parse_state(lines_df(spark, lines)).collect()]
    assert got == [("A", 18500.0, ["B", "B", "C", "D"]), ("D", 3625.0, []), ("Y", 1000.0, [])]
    state = PR.build_state(parse_edges(lines_df(spark, EDGE_LINES)))
    a = {r.title: r.links for r in state.collect()}
    assert a["A"] == ["B", "B", "C", "D"] and "D" not in a
    back = parse_state(format_state(state).withColumnRenamed("line", "line"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, state.collect()))


def test_merge_rankings_order(spark):
    runs = ["r1", "r1", "r1", "r2", "r2", "r2", "r2"]
    lines = ["9 , A", "5 , B", "1 , C", "7 , D", "5 , E", "1 , C", "x , bad"]
    merged = merge_rankings(number_runs(parse_rankings(lines_df(spark, lines, runs)))).orderBy("position")
    got = [(r.title, r.input_no) for r in merged.collect()]
    assert got == [("A", 1), ("D", 2), ("E", 2), ("B", 1), ("C", 2), ("C", 1)]


def test_runs_without_parsed_lines_keep_their_number(spark):
    runs = ["a", "b", "c"]
    lines = ["3 , X", "not a rank", "5 , Y"]
    df = lines_df(spark, lines, runs)
    merged = merge_rankings(number_runs(parse_rankings(df), df)).orderBy("position").collect()
    assert [(r.title, r.input_no) for r in merged] == [("Y", 3), ("X", 1)]


def test_link_tables_match_brute_force(spark, tables_dir):
    lines = [r.line for r in spark.read.parquet(f"{tables_dir}/link_lines.parquet").collect()]
    exp = brute.edges(lines)
    edges = jobs.edges(spark, tables_dir)
    assert sorted(map(tuple, edges.collect())) == sorted(exp)
    out_deg, in_deg = Counter(s for s, _ in exp), Counter(d for _, d in exp)
    titles = set(out_deg) | set(in_deg)
    got = {r.title: (r.out_degree, r.in_degree) for r in degrees(edges).collect()}
    assert got == {t: (out_deg[t], in_deg[t]) for t in titles}
    s = graph_summary(edges).first()
    assert (s.n_edges, s.n_distinct_edges, s.n_self_loops, s.n_pages, s.n_no_out_links, s.n_no_in_links) == (
        len(exp), len(set(exp)), sum(a == b for a, b in exp), len(titles),
        sum(out_deg[t] == 0 for t in titles), sum(in_deg[t] == 0 for t in titles))


def test_pagerank_matches_brute_force(spark, tables_dir):
    lines = [r.line for r in spark.read.parquet(f"{tables_dir}/link_lines.parquet").collect()]
    hist = brute.pagerank(brute.edges(lines), history=True)
    got = jobs.pagerank_round_history(spark, tables_dir).collect()
    assert len(got) == sum(len(h) for h in hist)
    for r in got:
        assert brute.close(r.rank, hist[r.round - 1][r.title]), r
    mass = {r.round: r for r in jobs.pagerank_rank_mass(spark, tables_dir).collect()}
    for t in range(1, 10):
        law = 1500 * mass[t + 1].n_vertices + 0.85 * (mass[t].rank_total - mass[t].rank_dangling)
        assert brute.close(mass[t + 1].rank_total, law, 1e-9)
    report = jobs.pagerank_report(spark, tables_dir).collect()
    assert sum(len(r.titles) for r in report) == len(hist[-1])
    assert sorted(r.position for r in report) == list(range(1, len(report) + 1))
    top = jobs.pagerank_top_pages(spark, tables_dir).orderBy("position").collect()
    exp_top = sorted(hist[-1].items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [r.title for r in top] == [t for t, _ in exp_top]


def test_pagerank_resumes_from_state_folder(spark, small_dir, tmp_path):
    edges = jobs.edges(spark, small_dir)
    state_dir = str(tmp_path / "rounds")
    PR.pagerank(edges, rounds=4, state_dir=state_dir)
    assert PR.finished_rounds(spark, state_dir) == [1, 2, 3, 4]
    resumed = {r.title: r.rank for r in PR.pagerank(edges, rounds=6, state_dir=state_dir).collect()}
    fresh = {r.title: r.rank for r in PR.pagerank(edges, rounds=6).collect()}
    assert resumed.keys() == fresh.keys()
    assert all(brute.close(resumed[k], fresh[k]) for k in fresh)


def _state_round(rows, d=0.85, s=10000.0):
    got, links, n_got = defaultdict(float), defaultdict(list), Counter()
    for title, rank, ls in rows:
        links[title] += ls
        for link in ls:
            got[link] += rank / len(ls)
            n_got[link] += 1
    keep = {t for t in links if links[t]} | set(n_got)
    return [(t, s * (1 - d) + d * got.get(t, 0.0), sorted(links.get(t, []))) for t in keep]


def test_state_rounds_match_brute_force(spark, tables_dir):
    state = [tuple(r) for r in state_jobs.parse_saved_state(spark, tables_dir).collect()]
    exp = state
    for _ in range(3):
        exp = _state_round(exp)
    got = {r.title: (r.rank, r.links) for r in PR.advance_state(
        state_jobs.parse_saved_state(spark, tables_dir), rounds=3).collect()}
    assert got.keys() == {t for t, _, _ in exp}
    for t, rank, links in exp:
        assert brute.close(got[t][0], rank) and got[t][1] == links


def test_rank_totals(spark, small_dir):
    ranks = {r.title: r.rank for r in jobs.pagerank_ranks(spark, small_dir).collect()}
    rows = jobs.template_rank_totals(spark, small_dir).collect()
    pairs = {(r.template, r.title) for r in jobs.extract_templates(spark, small_dir).collect()}
    for r in rows:
        titles = {t for k, t in pairs if k == r.template}
        ranked = [t for t in titles if t in ranks]
        assert (r.n_titles, r.n_ranked) == (len(titles), len(ranked))
        if ranked:
            assert brute.close(r.rank_sum, sum(ranks[t] for t in ranked))
            assert r.top_title == min(ranked, key=lambda t: (-ranks[t], t))
        else:
            assert r.rank_sum is None and r.top_title is None
    top = jobs.top_pages_with_categories(spark, small_dir).collect()
    assert len(top) == min(100, len(ranks))
    assert all(r.categories == sorted(set(r.categories)) for r in top)
    missing = jobs.link_targets_without_page(spark, small_dir)
    assert missing.where(F.col("n_sources") > F.col("n_in_links")).count() == 0


def test_sources_in_many_buckets_keep_their_ranks(spark, small_dir):
    edges = jobs.edges(spark, small_dir)
    shares, vertices = PR.prepare_graph(edges, bucket_edges=3)
    assert vertices.agg(F.max("buckets")).first()[0] > 1
    assert shares.groupBy("src", "bucket").count().agg(F.max("count")).first()[0] <= 3 * 3
    split = {r.title: r.rank for r in PR.pagerank(edges, rounds=10, bucket_edges=3).collect()}
    plain = {r.title: r.rank for r in PR.pagerank(edges, rounds=10).collect()}
    assert split.keys() == plain.keys()
    assert all(brute.close(split[k], plain[k]) for k in plain)


def test_resume_from_saved_state_continues_after_a_stop(spark, small_dir, monkeypatch):
    rounds = []
    real = PR.state_round

    def failing(state, *args):
        rounds.append(1)
        if len(rounds) == 3:
            raise RuntimeError("stopped")
        return real(state, *args)

    monkeypatch.setattr(PR, "state_round", failing)
    with pytest.raises(RuntimeError):
        state_jobs.pagerank_resume(spark, small_dir, rounds=4)
    resumed = state_jobs.pagerank_resume(spark, small_dir, rounds=4)
    assert len(rounds) == 5  # two rounds, the stopped one, and only the two that were left
    fresh = PR.advance_state(state_jobs.parse_saved_state(spark, small_dir), rounds=4)
    ranks = {r.title: r.rank for r in fresh.collect()}
    assert {r.title for r in resumed.collect()} == ranks.keys()
    assert all(brute.close(r.rank, ranks[r.title]) for r in resumed.collect())


def test_round_deltas(spark, small_dir):
    lines = [r.line for r in spark.read.parquet(f"{small_dir}/link_lines.parquet").collect()]
    hist = brute.pagerank(brute.edges(lines), history=True)
    got = {r.round: r for r in jobs.pagerank_round_deltas(spark, small_dir).collect()}
    prev = {t: 10000.0 for t in hist[0]}
    for t, ranks in enumerate(hist, start=1):
        changes = [abs(ranks[v] - prev[v]) for v in ranks]
        assert got[t].n_vertices == len(ranks)
        assert brute.close(got[t].max_change, max(changes), 1e-6)
        prev = ranks
