"""Edge-list lines and the link graph they describe.

A line ``a,b,c,d`` holds the edges a->b and c->d: it is split at every comma,
fields empty before trimming are dropped, the rest are trimmed of characters
up to U+0020 and taken two at a time. There is no quoting, so a title holding
a comma is split. An unpaired last field is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiflow.functions.text import split_nonempty_fields
from wikiflow.plans.storage import release_after, share
from wikiflow.session import scratch_path


def parse_edges(lines: DataFrame) -> DataFrame:
    """``(src, dst)`` per edge; repeated lines and edges repeat, self-loops stay."""
    # the field array is a column of its own so the pairing lambda reads it
    # instead of re-splitting the line for every field
    fields = lines.select(split_nonempty_fields(F.col("line")).alias("f"))
    pairs = F.filter(
        F.transform("f", lambda f, i: F.struct(
            f.alias("src"), F.get(F.col("f"), i + 1).alias("dst"), i.alias("i"))),
        lambda p: ((p["i"] % 2) == 0) & p["dst"].isNotNull())
    return fields.select(F.inline(pairs)).select("src", "dst")


def edge_multiplicities(edges: DataFrame) -> DataFrame:
    """``(src, dst, m)``: each distinct edge once with its number of copies.

    Partial aggregation folds the copies map-side, so a hub that many
    sources point at never arrives in one task as raw rows.
    """
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(title, out_degree, in_degree)`` for every title that is a src or a dst."""
    m = edge_multiplicities(edges)
    ends = (m.select(F.col("src").alias("title"), F.col("m").alias("o"), F.lit(0).cast("long").alias("i"))
            .unionByName(m.select(F.col("dst").alias("title"), F.lit(0).cast("long").alias("o"),
                                  F.col("m").alias("i"))))
    return ends.groupBy("title").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: edges, distinct edges, self-loops, pages, pages without out- or in-links.

    Edge-level and page-level rows are tagged and unioned so that a single
    global aggregate produces the row (no join of one-row tables).
    """
    m = edge_multiplicities(edges)
    d = degrees(edges)
    rows = (m.select(F.lit(True).alias("is_edge"), "m", (F.col("src") == F.col("dst")).alias("loop"),
                     F.lit(None).cast("long").alias("out_degree"),
                     F.lit(None).cast("long").alias("in_degree"))
            .unionByName(d.select(F.lit(False).alias("is_edge"), F.lit(None).cast("long").alias("m"),
                                  F.lit(None).cast("boolean").alias("loop"), "out_degree", "in_degree")))
    e, p = F.col("is_edge"), ~F.col("is_edge")
    return rows.agg(
        F.coalesce(F.sum(F.when(e, F.col("m"))), F.lit(0)).cast("long").alias("n_edges"),
        F.count(F.when(e, 1)).alias("n_distinct_edges"),
        F.coalesce(F.sum(F.when(e & F.col("loop"), F.col("m"))), F.lit(0)).cast("long").alias("n_self_loops"),
        F.count(F.when(p, 1)).alias("n_pages"),
        F.count(F.when(p & (F.col("out_degree") == 0), 1)).alias("n_no_out_links"),
        F.count(F.when(p & (F.col("in_degree") == 0), 1)).alias("n_no_in_links"),
    )


def targets_without_page(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """Link targets that no page holds: ``(title, n_in_links, n_sources)``.

    Edges are first reduced to one row per target (partial aggregation
    absorbs hubs), so the anti join against page titles sees no skewed key.
    """
    per_target = (edge_multiplicities(edges).groupBy("dst")
                  .agg(F.sum("m").alias("n_in_links"), F.count(F.lit(1)).alias("n_sources")))
    known = titles.select(F.col("title").alias("dst")).where(F.col("dst").isNotNull())
    return (per_target.join(known, "dst", "left_anti")
            .select(F.col("dst").alias("title"), "n_in_links", "n_sources"))


def levels_from(links: DataFrame, start: DataFrame) -> DataFrame:
    """``(title, clicks)``: every title that ``links`` lead to from a title of ``start``, with the fewest links to it.

    Breadth-first: each level joins the pages found last to their links and
    drops those found before. Levels are written to the scratch folder, which
    cuts the lineage, and their number is the longest shortest path.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "clicks")
    latest, level = start.select("title"), 0
    while True:
        latest.write.parquet(f"{folder}/clicks={level}")
        found = spark.read.schema("title string, clicks int").parquet(folder)
        latest = spark.read.schema("title string").parquet(f"{folder}/clicks={level}")
        if latest.isEmpty():
            return found
        latest = (links.join(latest, links["src"] == latest["title"]).select(F.col("dst").alias("title"))
                  .distinct().join(found, "title", "left_anti"))
        level += 1


def clicks_from(edges: DataFrame, start: str) -> DataFrame:
    """``(title, clicks)``: the fewest links from ``start`` to every page, null if no path leads there."""
    titles = edges.select(F.explode(F.array("src", "dst")).alias("title")).distinct()
    with release_after():
        found = levels_from(share(edges.where("src <> dst").distinct()), titles.where(F.col("title") == start))
    return titles.join(found, "title", "left")
