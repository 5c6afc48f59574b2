"""How a link graph hangs together: groups of pages that can all reach each other, and where they lie.

Most pages of a large link graph form one core. It is found by following links
both ways from one well-linked page, which also parts the other pages so that
no group lies on two sides. What is left is thinned and then settled for all
groups at once: the smallest title spreads along the links, and the pages that
lead back to it form its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiflow.operators.links import degrees, levels_from
from wikiflow.plans.storage import written
from wikiflow.session import scratch_path


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _sides(titles: DataFrame, links: DataFrame, start: str) -> DataFrame:
    """``titles`` with ``follows`` and ``leads``: whether a path leads from ``start`` to them, and from them to ``start``."""
    first = titles.where(F.col("title") == start)
    flag = lambda found, name: found.select("title", F.lit(True).alias(name))
    both = (titles.join(flag(levels_from(links, first), "follows"), "title", "left")
            .join(flag(levels_from(_turned(links), first), "leads"), "title", "left"))
    return written(both.fillna(False, ["follows", "leads"]), "sides")


def _within(links: DataFrame, classes: DataFrame, *kind: str) -> DataFrame:
    """The links whose two titles agree in the columns ``kind`` of ``classes``."""
    at = lambda end: classes.select(F.col("title").alias(end), F.struct(*kind).alias(f"{end}_kind"))
    return (links.join(at("src"), "src").join(at("dst"), "dst")
            .where("src_kind = dst_kind").select("src", "dst"))


def _on_cycles(links: DataFrame) -> DataFrame:
    """Drop links that lie on no cycle because one end has no further links, until none is left."""
    links = written(links, "links")
    n = links.count()
    while n:
        links = written(links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                        .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
                        .select("src", "dst"), "links")
        before, n = n, links.count()
        if n == before:
            break
    return links


def _least_before(links: DataFrame) -> DataFrame:
    """``(title, group_title)``: the smallest title from which ``links`` lead to each title, itself included."""
    found = links.select(F.explode(F.array("src", "dst")).alias("title")).distinct().withColumn("group_title", F.col("title"))
    found = written(found.withColumn("changed", F.lit(True)), "least-titles")
    while not (changed := found.where("changed")).isEmpty():
        offers = (links.join(changed.select(F.col("title").alias("src"), "group_title"), "src")
                  .groupBy(F.col("dst").alias("title")).agg(F.min("group_title").alias("offer")))
        found = written(found.join(offers, "title", "left").select(
            "title", F.least("group_title", "offer").alias("group_title"),
            F.coalesce(F.col("offer") < F.col("group_title"), F.lit(False)).alias("changed")), "least-titles")
    return found.drop("changed")


def link_groups(titles: DataFrame, links: DataFrame, sides: DataFrame) -> DataFrame:
    """``(title, group_title)``: the smallest title among those that each title can reach and be reached from.

    ``sides`` are those of one title, as :func:`_sides` gives them.
    """
    spark, folder = titles.sparkSession, scratch_path(titles.sparkSession, "groups")
    core = sides.where("follows AND leads")
    core.select("title", F.lit(core.agg(F.min("title")).first()[0]).alias("group_title")).write.parquet(f"{folder}/round=0")
    rest, number = _on_cycles(_within(links, sides.where("NOT (follows AND leads)"), "follows", "leads")), 0
    while not rest.isEmpty():
        number += 1
        least = _least_before(rest)
        rest = written(_within(rest, least, "group_title"), "links")
        (levels_from(_turned(rest), least.where("title = group_title")).select("title").join(least, "title")
         .write.parquet(f"{folder}/round={number}"))
        done = spark.read.parquet(f"{folder}/round={number}").select("title")
        rest = _on_cycles(rest.join(done.withColumnRenamed("title", "src"), "src", "left_anti")
                          .join(done.withColumnRenamed("title", "dst"), "dst", "left_anti").select("src", "dst"))
    found = spark.read.schema("title string, group_title string").parquet(folder)
    return titles.join(found, "title", "left").select("title", F.coalesce("group_title", "title").alias("group_title"))


def link_regions(edges: DataFrame) -> DataFrame:
    """``(title, group_title, region)`` of every page of the link graph.

    The core is the largest group, or of equal ones that with the smallest
    title. Other pages lead into it (``in``), follow from it (``out``) or do
    neither (``apart``).
    """
    titles = written(edges.select(F.explode(F.array("src", "dst")).alias("title")).distinct(), "titles")
    links = written(edges.where("src <> dst").distinct(), "links")
    if titles.isEmpty():
        return titles.select("title", F.col("title").alias("group_title"), F.lit("core").alias("region"))
    start = degrees(edges).orderBy(F.least("in_degree", "out_degree").desc(), "title").first().title
    sides = _sides(titles, links, start)
    groups = written(link_groups(titles, links, sides), "groups")
    core = groups.groupBy("group_title").count().orderBy(F.desc("count"), "group_title").first().group_title
    if not sides.where((F.col("title") == core) & F.col("follows") & F.col("leads")).head(1):
        sides = _sides(titles, links, core)
    region = (F.when(F.col("follows") & F.col("leads"), "core").when(F.col("leads"), "in")
              .when(F.col("follows"), "out").otherwise("apart"))
    return groups.join(sides, "title").select("title", "group_title", region.alias("region"))
