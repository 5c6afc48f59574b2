"""Streaming versions of the count reports.

Each function consumes every file now in ``incoming`` (new files on later
runs), keeps its state and counts under ``state_dir``, and returns the
current result. Run it again after new files land, or after a crash: the
checkpoint in ``state_dir`` makes it pick up exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikiflow.operators import cooccurrence as C
from wikiflow.operators import infobox as I
from wikiflow.operators import pages as P
from wikiflow.streaming.incremental import (LINE_SCHEMA, TEXT_SCHEMA, current_counts, current_rows,
                                            dump_counts_stream, rows_counts_stream)


def category_counts(spark: SparkSession, incoming: str, state_dir: str, **kw) -> DataFrame:
    """``(category, n)`` over all dumps delivered so far."""
    dump_counts_stream(spark, incoming, state_dir,
                       lambda pages: P.category_counts(P.usable_pages(pages, ("revision",))),
                       count_keys=["category"], **kw)
    return current_counts(spark, state_dir, ["category"])


def crosslanguage_counts(spark: SparkSession, incoming: str, state_dir: str, **kw) -> DataFrame:
    """``(language, n)`` over all dumps delivered so far."""
    dump_counts_stream(spark, incoming, state_dir,
                       lambda pages: P.crosslanguage_counts(P.usable_pages(pages, ("revision",))),
                       count_keys=["language"], **kw)
    return current_counts(spark, state_dir, ["language"])


def revisions_per_day(spark: SparkSession, incoming: str, state_dir: str, **kw) -> DataFrame:
    """``(day, n)``; a late page still updates its own day."""
    dump_counts_stream(
        spark, incoming, state_dir,
        lambda pages: P.revisions_per_day(P.usable_pages(pages, ("revision", "timestamp"))),
        count_keys=["day"], **kw)
    return current_counts(spark, state_dir, ["day"])


def page_rejects(spark: SparkSession, incoming: str, state_dir: str, **kw) -> DataFrame:
    """``(dump, start, reason)``: the quarantine, appended per batch."""
    dump_counts_stream(spark, incoming, state_dir, P.page_rejects, **kw)
    return current_rows(spark, state_dir, ["dump", "start", "reason"])


def infobox_census(spark: SparkSession, incoming: str, state_dir: str, **kw) -> DataFrame:
    """``(label, n)`` over all infobox lines delivered so far."""
    rows_counts_stream(spark, incoming, state_dir, LINE_SCHEMA,
                       lambda rows: I.infobox_census(I.classify_infoboxes(rows)),
                       count_keys=["label"], **kw)
    return current_counts(spark, state_dir, ["label"])


def cooccurrence_counts(spark: SparkSession, incoming: str, state_dir: str,
                        window: int = C.WINDOW, **kw) -> DataFrame:
    """``(left_word, right_word, n)`` over all corpus rows delivered so far."""
    rows_counts_stream(spark, incoming, state_dir, TEXT_SCHEMA,
                       lambda rows: C.cooccurrence_counts(C.tokenize(rows), window),
                       count_keys=["left_word", "right_word"], **kw)
    return current_counts(spark, state_dir, ["left_word", "right_word"])
