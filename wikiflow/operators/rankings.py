"""Saved state lines, ranking files and rank groups.

State lines look like ``title ,<TAB>rank  ,link  ,link  ``; ranking lines
like ``5000 , Title``. Both are split at every comma, fields empty before
trimming are dropped and the rest trimmed of characters up to U+0020. Lines
that do not parse give no row (they never fail the job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiflow.functions.text import split_nonempty_fields
from wikiflow.operators.pages import sorted_values_by_key
from wikiflow.plans.ordering import with_position
from wikiflow.plans.scan import ordered_scan

#: A decimal number: optional sign, digits with an optional fraction (or a
#: bare fraction), optional exponent. Casting alone would also accept
#: ``NaN``, ``Infinity`` and Java's ``1.5d``.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: A base-10 integer with an optional sign.
INTEGER = r"^[+-]?[0-9]+$"


def parse_state(lines: DataFrame) -> DataFrame:
    """``(title, rank, links)`` per valid state line; repeated lines repeat."""
    fields = split_nonempty_fields(F.col("line"))
    parsed = lines.select(fields.alias("f")).select(
        F.get("f", 0).alias("title"),
        F.get("f", 1).alias("rank_text"),
        F.slice("f", 3, F.greatest(F.size("f") - 2, F.lit(0))).alias("links"))
    return (parsed.where(F.col("rank_text").rlike(DECIMAL_NUMBER))
            .select("title", F.col("rank_text").try_cast("double").alias("rank"), "links")
            .where(F.col("rank").isNotNull()))


def format_state(state: DataFrame) -> DataFrame:
    """State rows as padded state lines that :func:`parse_state` reads back."""
    cells = F.concat(F.array(F.concat(F.col("title"), F.lit(" "))),
                     F.array(F.concat(F.lit("\t"), F.col("rank").cast("string"), F.lit("  "))),
                     F.transform("links", lambda link: F.concat(link, F.lit("  "))))
    return state.select(F.array_join(cells, ",").alias("line"))


def parse_rankings(lines: DataFrame) -> DataFrame:
    """``(run, rank_int, title)`` per valid ``integer , title`` line."""
    fields = split_nonempty_fields(F.col("line"))
    parsed = lines.select("run", fields.alias("f")).select(
        "run", F.get("f", 0).alias("n"), F.get("f", 1).alias("title"))
    return (parsed.where(F.col("n").rlike(INTEGER) & F.col("title").isNotNull())
            .select("run", F.col("n").try_cast("long").alias("rank_int"), "title")
            .where(F.col("rank_int").isNotNull()))


def number_runs(rankings: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Add ``input_no``: 1, 2, ... for the distinct runs in ascending binary order.

    Runs are numbered over ``lines`` (all ranking lines, so a run none of
    whose lines parse still takes its number) or, without it, over
    ``rankings``. There is one row per ranking file in the run table, so
    numbering it and broadcasting it back is bounded by the number of files.
    """
    runs = (lines if lines is not None else rankings).select("run").distinct()
    runs = with_position(runs, [F.asc("run")], "input_no").select(
        "run", F.col("input_no").cast("int").alias("input_no"))
    return rankings.join(F.broadcast(runs), "run")


def merge_rankings(ranked: DataFrame) -> DataFrame:
    """``(position, rank_int, title, input_no)`` merged highest first.

    Order: ``rank_int`` descending, then the later ranking first, then title.
    Duplicates are kept.
    """
    return with_position(
        ranked.select("rank_int", "title", "input_no"),
        [F.desc("rank_int"), F.desc("input_no"), F.asc("title")],
    ).select("position", "rank_int", "title", "input_no")


def ranking_places(rankings: DataFrame) -> DataFrame:
    """``(run, title, rank_int, place)``: each title once per run, with its highest rank.

    ``place`` is 1 plus the number of titles ranked higher, so equal ranks
    share a place. Titles are counted per rank and the counts summed in blocks
    of ranks, so no task sees a whole ranking.
    """
    best = rankings.groupBy("run", "title").agg(F.max("rank_int").alias("rank_int"))
    per_rank = (best.groupBy("run", "rank_int").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("_descending", F.bitwise_not("rank_int")))
    above = ordered_scan(per_rank, ["run"], "_descending", totals={"n": "above"})
    return best.join(above.select("run", "rank_int", (F.col("above") + 1).alias("place")), ["run", "rank_int"])


def ranking_changes(rankings: DataFrame) -> DataFrame:
    """Rank and place of every title in each run and in the run that follows it.

    ``(from_run, to_run, title, old_rank, new_rank, old_place, new_place)``;
    the values of a run that lacks the title are null. Runs follow each other
    in ascending binary order. The table of runs has one row per ranking file,
    which bounds its window and its broadcast.
    """
    following = F.lead("run").over(Window.orderBy("run"))
    steps = (rankings.select("run").distinct().select(F.col("run").alias("from_run"), following.alias("to_run"))
             .where(F.col("to_run").isNotNull()))
    sides = steps.select("from_run", "to_run", F.explode(F.array("from_run", "to_run")).alias("run"))
    old, new = F.col("run") == F.col("from_run"), F.col("run") == F.col("to_run")
    return (ranking_places(rankings).join(F.broadcast(sides), "run")
            .groupBy("from_run", "to_run", "title")
            .agg(F.max(F.when(old, F.col("rank_int"))).alias("old_rank"),
                 F.max(F.when(new, F.col("rank_int"))).alias("new_rank"),
                 F.max(F.when(old, F.col("place"))).alias("old_place"),
                 F.max(F.when(new, F.col("place"))).alias("new_place")))


def rank_groups(ranks: DataFrame) -> DataFrame:
    """``(rank_int, titles, position)``: titles per truncated rank, highest group first."""
    groups = sorted_values_by_key(ranks.select(F.floor("rank").cast("long").alias("rank_int"), "title"),
                                  "rank_int", "title", "titles")
    return (with_position(groups, [F.desc("rank_int")])
            .select("rank_int", "titles", F.col("position").cast("int").alias("position")))
