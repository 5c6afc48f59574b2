"""Saved PageRank state (``saved_ranks``) and saved rankings (``ranking_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.operators import pagerank as PR
from wikiflow.operators.rankings import (merge_rankings as merge_ranked, number_runs, ranking_changes as changes,
                                         parse_rankings, parse_state, rank_groups)
from wikiflow.plans.storage import work_dir
from wikiflow.sources.tables import line_table_path, read_line_table


def parse_saved_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, rank, links)`` per valid saved state line."""
    return parse_state(read_line_table(spark, tables_dir, "saved_ranks"))


def pagerank_resume(spark: SparkSession, tables_dir: str, rounds: int = PR.ROUNDS,
                    state_dir: str | None = None) -> DataFrame:
    """Continue PageRank from saved state for ``rounds`` rounds.

    Each round is written to ``state_dir``, by default a folder that belongs to
    this input, and a rerun continues after the last complete round.
    """
    state_dir = state_dir or work_dir(
        spark, "resumed-pagerank", [line_table_path(spark, tables_dir, "saved_ranks")])
    return PR.advance_state(parse_saved_state(spark, tables_dir), rounds, state_dir=state_dir)


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One PageRank round applied to the saved state."""
    return pagerank_resume(spark, tables_dir, rounds=1)


def rank_groups_from_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank_int, titles, position)`` over the saved state, highest group first."""
    return rank_groups(parse_saved_state(spark, tables_dir))


def ranked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(run, rank_int, title, input_no)`` for every parsed ranking line."""
    lines = read_line_table(spark, tables_dir, "ranking_lines", "run")
    return number_runs(parse_rankings(lines), lines)


def merge_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(position, rank_int, title, input_no)``: all saved rankings merged highest first."""
    return merge_ranked(ranked_lines(spark, tables_dir))


def count_ranked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(run, n_pages)``: parsed rows per saved ranking."""
    rows = parse_rankings(read_line_table(spark, tables_dir, "ranking_lines", "run"))
    return rows.groupBy("run").agg(F.count(F.lit(1)).alias("n_pages"))


def ranking_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How pages moved from each saved ranking to the next: old and new rank and place of every title."""
    return changes(parse_rankings(read_line_table(spark, tables_dir, "ranking_lines", "run")))


# ---- the same reports in DuckDB SQL over saved_ranks and ranking_lines ---------

_FIELDS = (r"list_transform(list_filter(string_split(line, ','), lambda x: x <> ''), "
           r"lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))")

PARSE_SAVED_STATE_SQL = f"""
WITH f AS (SELECT {_FIELDS} AS f FROM saved_ranks)
SELECT f[1] AS title, CAST(f[2] AS DOUBLE) AS rank, f[3:] AS links
FROM f
WHERE len(f) >= 2 AND regexp_matches(f[2], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
"""

RANK_GROUPS_FROM_STATE_SQL = f"""
WITH g AS (SELECT floor(rank)::BIGINT AS rank_int, list_sort(list(title)) AS titles
           FROM ({PARSE_SAVED_STATE_SQL}) GROUP BY 1)
SELECT rank_int, titles, (row_number() OVER (ORDER BY rank_int DESC))::INTEGER AS position FROM g
"""

PARSED_RANKINGS_SQL = f"""
WITH f AS (SELECT run, {_FIELDS} AS f FROM ranking_lines)
SELECT run, TRY_CAST(f[1] AS BIGINT) AS rank_int, f[2] AS title
FROM f
WHERE len(f) >= 2 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

MERGE_RANKINGS_SQL = f"""
WITH p AS ({PARSED_RANKINGS_SQL}),
n AS (SELECT run, (row_number() OVER (ORDER BY run))::INTEGER AS input_no
      FROM (SELECT DISTINCT run FROM ranking_lines))
SELECT row_number() OVER (ORDER BY rank_int DESC, input_no DESC, title) AS position,
       rank_int, title, input_no
FROM p JOIN n USING (run)
"""

COUNT_RANKED_PAGES_SQL = f"SELECT run, count(*) AS n_pages FROM ({PARSED_RANKINGS_SQL}) GROUP BY run"

RANKING_CHANGES_SQL = f"""
WITH best AS (SELECT run, title, max(rank_int) AS r FROM ({PARSED_RANKINGS_SQL}) GROUP BY run, title),
p AS (SELECT run, title, r, rank() OVER (PARTITION BY run ORDER BY r DESC) AS place FROM best),
steps AS (SELECT run AS from_run, lead(run) OVER (ORDER BY run) AS to_run FROM (SELECT DISTINCT run FROM best))
SELECT from_run, to_run, title,
       max(r) FILTER (WHERE run = from_run) AS old_rank, max(r) FILTER (WHERE run = to_run) AS new_rank,
       max(place) FILTER (WHERE run = from_run) AS old_place, max(place) FILTER (WHERE run = to_run) AS new_place
FROM steps JOIN p ON run = from_run OR run = to_run
WHERE to_run IS NOT NULL GROUP BY from_run, to_run, title
"""
