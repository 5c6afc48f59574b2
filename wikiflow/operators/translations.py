"""Important pages that a language still lacks.

Comparing every language with every page would multiply the two. Instead, pages
are numbered by rank once. Between two neighbouring numbers of pages that a
language has lie exactly the pages that it lacks, so its first ``k`` gaps follow
from those numbers alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiflow.functions.text import simple_lower
from wikiflow.plans.ordering import with_position
from wikiflow.plans.storage import written

#: Consecutive ranks that are ordered together; a language held by most pages is spread over many such blocks.
BLOCK = 100_000


def missing_translations(pages: DataFrame, ranks: DataFrame, k: int = 100, block: int = BLOCK) -> DataFrame:
    """``(language, position, title, rank)``: the ``k`` highest-ranked titles without a value for each language.

    A cross-language value's language is its lower-cased text before the first
    ``:``. Languages are all that occur in ``pages``, titles those that have a
    rank. Ranks equal to six decimal places are ordered by title.
    """
    codes = (pages.select("title", F.explode("crosslanguages").alias("value"))
             .select("title", simple_lower(F.substring_index("value", ":", 1)).alias("language")).distinct())
    ranked = written(with_position(ranks.join(pages.select("title").distinct(), "title"),
                                   [F.desc(F.round("rank", 6)), F.asc("title")], "at"), "ranked-titles")
    # one closing row per language, after the last title, so that every gap ends at a row
    end = ranked.count() + 1
    had = written(codes.join(ranked.select("title", "at"), "title").select("language", "at")
                  .unionByName(codes.select("language", F.lit(end).cast("long").alias("at")).distinct())
                  .withColumn("block", F.floor(F.col("at") / block)), "translated")
    by_block = Window.partitionBy("language").orderBy("block")
    blocks = (had.groupBy("language", "block").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last"))
              .select("language", "block",
                      F.coalesce(F.sum("n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                      F.lag("last", 1, 0).over(by_block).alias("previous"))
              .where(F.col("previous") - F.col("before") < k))
    inside = Window.partitionBy("language", "block").orderBy("at")
    gaps = (had.join(blocks, ["language", "block"])
            .select("language", "at", F.coalesce(F.lag("at").over(inside), "previous").alias("after"),
                    (F.col("before") + F.row_number().over(inside) - 1).alias("n_had"))
            # titles after+1 .. at-1 are missing; after - n_had are missing before them
            .withColumn("lacked", F.col("after") - F.col("n_had"))
            .withColumn("upto", F.least(F.col("at") - 1, F.col("after") + k - F.col("lacked")))
            .where(F.col("upto") > F.col("after")))
    missing = gaps.select("language", "after", "lacked", F.explode(F.sequence(F.col("after") + 1, F.col("upto"))).alias("at"))
    return (missing.join(ranked, "at")
            .select("language", (F.col("lacked") + F.col("at") - F.col("after")).cast("int").alias("position"), "title", "rank"))
