"""Reports that bring several sources together: words of categories, and everything about a page."""

from collections import defaultdict
from wikiflow.jobs import graph, infobox
from wikiflow.jobs.overview import in_buckets, join_by_title, page_overview


def test_overview_joins_stored_tables_without_a_shuffle(spark):
    schemas = {"pages": "title string, revision_ts string, categories array<string>", "templates": "title string, templates array<string>",
               "degrees": "title string, out_degree long, in_degree long", "ranks": "title string, rank double"}
    rows = {"pages": [("Oak", "1", ["x"]), ("Elm", None, [])], "templates": [("Oak", ["tree"]), ("Ash", ["tree"])],
            "degrees": [("Oak", 2, 0)], "ranks": [("Oak", 1.5), ("Ash", 2.0)]}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = [in_buckets(spark.createDataFrame(rows[name], schema), f"test_{name}", "title", 4) for name, schema in schemas.items()]
        joined = join_by_title(*tables)
        assert sorted(map(tuple, joined.collect())) == [("Elm", None, [], [], 0, 0, None), ("Oak", "1", ["x"], ["tree"], 2, 0, 1.5)]
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_overview_has_every_current_page_once(spark, small_dir, tmp_path):
    titles = [r.title for r in graph.pagerank_ranks(spark, small_dir).limit(20).collect()] + ["Not linked"]
    pages = spark.createDataFrame([(t, None, []) for t in titles], "title string, revision_ts string, categories array<string>")
    found = page_overview(spark, small_dir, pages, str(tmp_path / "overview"), buckets=4).collect()
    templates = defaultdict(set)
    for r in infobox.extract_templates(spark, small_dir).collect():
        templates[r.title].add(r.template)
    ranks = {r.title: r.rank for r in graph.pagerank_ranks(spark, small_dir).collect()}
    degrees = {r.title: (r.out_degree, r.in_degree) for r in graph.link_degree_counts(spark, small_dir).collect()}
    assert sorted(r.title for r in found) == sorted(titles)
    for r in found:
        assert (r.templates, (r.out_degree, r.in_degree), r.rank) == (sorted(templates[r.title]), degrees.get(r.title, (0, 0)), ranks.get(r.title))
