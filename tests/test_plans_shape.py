"""Physical plan checks: work stays in the JVM, pairs need no shuffle, scans are pruned."""

import re

from pyspark.sql import functions as F

from wikiflow.jobs import graph, infobox, pages
from wikiflow.operators.pagerank import pagerank_round, prepare_graph, round_deltas
from wikiflow.plans.storage import release_after, share


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_reports_prune_and_push_down(spark, small_dir):
    plan = _plan(pages.category_usage_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(malformed), IsNotNull(has_revision)" in plan
    assert "ReadSchema: struct<categories:array<string>,has_revision:boolean,malformed:boolean>" in plan


def test_pagerank_rounds_do_not_move_the_edges(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with release_after():
            shares, vertices = (share(df) for df in prepare_graph(graph.edges(spark, small_dir)))
            ranks = vertices.select("title", F.lit(1.0).alias("rank"), "buckets").checkpoint()
            shares.count()
            lines = _plan(pagerank_round(shares, vertices, ranks)).splitlines()
            scans = [i for i, line in enumerate(lines) if re.search(r"InMemoryTableScan \[(src|title)#", line)
                     and re.search(r"bucket", line)][:2]
            assert len(scans) == 2
            assert not any("Exchange" in line for i in scans for line in lines[i - 3:i])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pagerank_edges_move_only_to_be_counted_and_to_their_bucket(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with release_after():
            plan = _plan(prepare_graph(graph.edges(spark, small_dir))[0])
            assert set(re.findall(r"Exchange hashpartitioning\(src#\d+, (\w+)#", plan)) == {"dst", "bucket"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_round_deltas_move_the_history_once(spark, tmp_path):
    rows = [("a", 1, 9000.0), ("b", 1, 10500.0), ("a", 2, 8000.0), ("b", 2, 10500.0), ("a", 4, 1.0)]
    spark.createDataFrame(rows, "title string, round int, rank double").write.parquet(f"{tmp_path}/history")
    deltas = round_deltas(spark.read.parquet(f"{tmp_path}/history"))
    assert {tuple(r) for r in deltas.collect()} == {(1, 2, 1000.0, 750.0), (2, 2, 1000.0, 500.0), (4, 1, None, None)}
    plan = _plan(round_deltas(spark.read.parquet(f"{tmp_path}/history")))
    assert "Join" not in plan and plan.count("hashpartitioning(title") == 1
