"""One row per page with what all sources know about it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.jobs import graph, infobox
from wikiflow.session import scratch_path

#: Buckets of every table that is matched by title.
BUCKETS = 64


def in_buckets(df: DataFrame, name: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """``df`` stored in ``buckets`` by ``key``, one file each.

    Tables stored alike are joined by ``key`` bucket by bucket, without another shuffle.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", scratch_path(spark, name)).saveAsTable(table))
    return spark.table(table)


def join_by_title(pages: DataFrame, templates: DataFrame, degrees: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every row of ``pages`` with its template names, numbers of links and rank; each table has a title once."""
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return (pages.join(templates, "title", "left").join(degrees, "title", "left").join(ranks, "title", "left")
            .select("title", "revision_ts", "categories", F.coalesce("templates", F.array().cast("array<string>")).alias("templates"),
                    zero("out_degree"), zero("in_degree"), "rank"))


def page_overview(spark: SparkSession, tables_dir: str, pages: DataFrame, out: str, buckets: int = BUCKETS) -> DataFrame:
    """Write the overview of ``pages`` to the new folder ``out`` and read it back.

    ``pages`` has each title once, as :func:`wikiflow.jobs.current.current_pages`
    gives them. Titles that only infoboxes or links know get no row.
    """
    templates = (infobox.extract_templates(spark, tables_dir).groupBy("title")
                 .agg(F.array_sort(F.collect_set("template")).alias("templates")))
    sources = {"pages": pages.select("title", "revision_ts", "categories"), "templates": templates,
               "degrees": graph.link_degree_counts(spark, tables_dir), "ranks": graph.pagerank_ranks(spark, tables_dir)}
    join_by_title(*(in_buckets(df, f"overview_{name}", "title", buckets) for name, df in sources.items())).write.parquet(out)
    return spark.read.parquet(out)
