"""Link-graph and PageRank reports over ``link_lines`` (and pages / infoboxes).

PageRank's ten rounds are computed once per input into a durable state
folder, one sub-folder per round; every report that needs ranks or the
round history reads that folder, and a stopped run resumes after the last
complete round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.jobs import pages as pages_jobs
from wikiflow.jobs.infobox import EXTRACT_TEMPLATES_SQL, extract_templates, infobox_attributes
from wikiflow.jobs.state import PARSE_SAVED_STATE_SQL, parse_saved_state
from wikiflow.operators import pagerank as PR
from wikiflow.operators.infobox import infobox_relations as relations
from wikiflow.operators.links import clicks_from, degrees, graph_summary, parse_edges, targets_without_page
from wikiflow.operators.pages import usable_pages
from wikiflow.operators.rankings import format_state, merge_rankings, rank_groups
from wikiflow.operators.regions import link_regions
from wikiflow.operators.similarity import related_titles
from wikiflow.operators.sinks import write_report
from wikiflow.operators.translations import missing_translations
from wikiflow.plans.storage import work_dir
from wikiflow.session import scratch_path
from wikiflow.sources.tables import line_table_path, read_line_table


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)`` parsed from the edge-list lines (stored table or text files)."""
    return parse_edges(read_line_table(spark, tables_dir, "link_lines"))


def link_degree_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, out_degree, in_degree)`` of every page of the link graph."""
    return degrees(edges(spark, tables_dir))


def link_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row profiling the link graph."""
    return graph_summary(edges(spark, tables_dir))


def build_rank_state(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(title, rank, links)``: the adjacency state PageRank starts from.

    With ``out`` the state is also written as padded state lines, the form
    :func:`wikiflow.operators.rankings.parse_state` reads back.
    """
    state = PR.build_state(edges(spark, tables_dir))
    if out:
        format_state(state).write.mode("overwrite").text(out)
    return state


def _state_dir(spark: SparkSession, tables_dir: str, damping: float, scale: float) -> str:
    return work_dir(spark, "pagerank", [line_table_path(spark, tables_dir, "link_lines")],
                    params=f"{damping}|{scale}")


def pagerank_ranks(spark: SparkSession, tables_dir: str, rounds: int = PR.ROUNDS,
                   damping: float = PR.DAMPING, scale: float = PR.SCALE) -> DataFrame:
    """``(title, rank)`` after ``rounds`` rounds; each round kept in the state folder."""
    state_dir = _state_dir(spark, tables_dir, damping, scale)
    return PR.pagerank(edges(spark, tables_dir), rounds, damping, scale, state_dir=state_dir)


def pagerank_round_history(spark: SparkSession, tables_dir: str, rounds: int = PR.ROUNDS) -> DataFrame:
    """``(title, round, rank)`` for rounds 1..``rounds``."""
    pagerank_ranks(spark, tables_dir, rounds)
    return PR.round_history(spark, _state_dir(spark, tables_dir, PR.DAMPING, PR.SCALE), rounds)


def pagerank_rank_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(round, n_vertices, rank_total, rank_dangling)`` per round."""
    return PR.rank_mass(pagerank_round_history(spark, tables_dir), edges(spark, tables_dir))


def pagerank_round_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(round, n_vertices, max_change, mean_change)``: how far each round moved the ranks."""
    return PR.round_deltas(pagerank_round_history(spark, tables_dir))


def pagerank_convergence(spark: SparkSession, tables_dir: str, tolerance: float = 1.0) -> DataFrame:
    """One row ``(n_rounds, last_change, ten_round_gap)``: when ranks settle, and how far the usual rounds are from that.

    Rounds run ten at a time and are kept with those of :func:`pagerank_ranks`
    until one of them moves no rank by ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be above 0")
    last, settled = 0, None
    while settled is None:
        last += PR.ROUNDS
        history = pagerank_round_history(spark, tables_dir, last)
        deltas = PR.round_deltas(history.where(F.col("round") >= last - PR.ROUNDS)).where(F.col("round") > last - PR.ROUNDS)
        settled = deltas.where(F.col("max_change") < tolerance).orderBy("round").first()
        if settled is None and history.isEmpty():
            return spark.range(1).select(F.lit(0).alias("n_rounds"), F.lit(None).cast("double").alias("last_change"),
                                         F.lit(None).cast("double").alias("ten_round_gap"))
    usual = history.where(F.col("round") == PR.ROUNDS).select("title", F.col("rank").alias("usual"))
    return (history.where(F.col("round") == settled["round"]).join(usual, "title")
            .agg(F.max(F.abs(F.col("rank") - F.col("usual"))).alias("ten_round_gap"))
            .select(F.lit(settled["round"]).alias("n_rounds"), F.lit(settled["max_change"]).alias("last_change"),
                    "ten_round_gap"))


def pagerank_update(spark: SparkSession, tables_dir: str, rounds: int = PR.ROUNDS,
                    out: str | None = None) -> DataFrame:
    """``(title, old_rank, rank)``: ranks of the current edge list, started from the saved ranks.

    With ``out`` the new ranks are also written as state lines (without links)
    that the next update reads as ``saved_ranks``.
    """
    saved = parse_saved_state(spark, tables_dir).groupBy("title").agg(F.max("rank").alias("rank"))
    state_dir = work_dir(spark, "updated-pagerank",
                         [line_table_path(spark, tables_dir, name) for name in ("link_lines", "saved_ranks")])
    ranks = PR.pagerank(edges(spark, tables_dir), rounds, state_dir=state_dir, start_ranks=saved)
    if out:
        no_links = F.array().cast("array<string>").alias("links")
        format_state(ranks.select("title", "rank", no_links)).write.mode("overwrite").text(out)
    return (ranks.join(saved.withColumnRenamed("rank", "old_rank"), "title", "left")
            .select("title", "old_rank", "rank"))


def clicks_from_page(spark: SparkSession, tables_dir: str, start: str = "Main Index") -> DataFrame:
    """``(title, clicks)``: how many links away from ``start`` each page lies; null where no path leads."""
    return clicks_from(edges(spark, tables_dir), start)


def link_graph_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, group_title, region)``: which pages can reach each other, and how the others lie to the largest such group."""
    return link_regions(edges(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(title, position, related_title, n_shared, score)``: further reading for each page, by shared sources of links."""
    return related_titles(edges(spark, tables_dir), k)


def infobox_relations(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(title, name, target, linked)``: infobox facts that name a page, written to ``out`` (default: scratch space)."""
    titles = usable_pages(pages_jobs.pages_table(spark, tables_dir), ("title",))
    out = out or scratch_path(spark, "relations")
    relations(infobox_attributes(spark, tables_dir), titles, edges(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def translation_gaps(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(language, position, title, rank)``: for each language, the ``k`` best-ranked pages without a translation."""
    pages = usable_pages(pages_jobs.pages_table(spark, tables_dir), ("revision", "title"))
    return missing_translations(pages, pagerank_ranks(spark, tables_dir), k)


def pagerank_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(rank_int, titles, position)``: pages grouped by truncated rank, highest first."""
    result = rank_groups(pagerank_ranks(spark, tables_dir))
    if out:
        write_report(result, out, ["rank_int", "titles"], "\t", order_by=["position"])
    return result


def pagerank_top_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(position, title, rank)`` of the ``k`` best-ranked pages."""
    return PR.top_pages(pagerank_ranks(spark, tables_dir), k)


def merge_round_rankings(spark: SparkSession, tables_dir: str, round_a: int = 1,
                         round_b: int = 2) -> DataFrame:
    """Truncated rankings of two rounds merged highest first (round_b wins ties)."""
    h = pagerank_round_history(spark, tables_dir).where(F.col("round").isin(round_a, round_b))
    ranked = h.select(F.floor("rank").cast("long").alias("rank_int"), "title",
                      F.when(F.col("round") == round_a, 1).otherwise(2).cast("int").alias("input_no"))
    return merge_rankings(ranked)


def _rank_totals(pairs: DataFrame, key: str, ranks: DataFrame) -> DataFrame:
    """Per ``key``: distinct titles, ranked titles, their rank sum and the best-ranked one."""
    distinct_pairs = pairs.select(key, "title").distinct()
    joined = distinct_pairs.join(ranks.select("title", "rank"), "title", "left")
    best = F.when(F.col("rank").isNotNull(), F.struct(-F.col("rank"), F.col("title")))
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count("rank").alias("n_ranked"),
        F.sum("rank").alias("rank_sum"),
        F.min_by("title", best).alias("top_title"))


def template_rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(template, n_titles, n_ranked, rank_sum, top_title)``."""
    return _rank_totals(extract_templates(spark, tables_dir), "template", pagerank_ranks(spark, tables_dir))


def category_rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, n_titles, n_ranked, rank_sum, top_title)`` over usable titled pages."""
    pages = usable_pages(pages_jobs.pages_table(spark, tables_dir), ("revision", "title"))
    pairs = pages.select(F.explode("categories").alias("category"), "title")
    return _rank_totals(pairs, "category", pagerank_ranks(spark, tables_dir))


def age_bucket_rank_totals(spark: SparkSession, tables_dir: str, as_of=pages_jobs.DUMP_DATE) -> DataFrame:
    """``(age_bucket, n_titles, n_ranked, rank_sum)``: how rank spreads over page ages."""
    pairs = pages_jobs.page_age_buckets(spark, tables_dir, as_of)
    return _rank_totals(pairs, "age_bucket", pagerank_ranks(spark, tables_dir)).drop("top_title")


def top_pages_with_categories(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(position, title, rank, categories)``: the top ``k`` pages with their distinct categories.

    The top list has exactly ``k`` rows, so it is broadcast to pick the page
    records it needs.
    """
    top = pagerank_top_pages(spark, tables_dir, k)
    pages = usable_pages(pages_jobs.pages_table(spark, tables_dir), ("revision",))
    cats = (pages.join(F.broadcast(top.select("title")), "title")
            .select("title", F.explode("categories").alias("category"))
            .groupBy("title").agg(F.array_sort(F.collect_set("category")).alias("categories")))
    return (top.join(cats, "title", "left")
            .select("position", "title", "rank",
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))


def link_targets_without_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, n_in_links, n_sources)`` for link targets no well-formed page record holds."""
    titles = pages_jobs.pages_table(spark, tables_dir).where(~F.col("malformed")).select("title")
    return targets_without_page(edges(spark, tables_dir), titles)


# ---- the same reports in DuckDB SQL over the link_lines table -----------------

_TRIM = r"regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

PARSE_EDGES_SQL = f"""
WITH f AS (
  SELECT list_transform(list_filter(string_split(line, ','), lambda x: x <> ''), lambda x: {_TRIM}) AS f
  FROM link_lines)
SELECT f[2 * k + 1] AS src, f[2 * k + 2] AS dst
FROM f, LATERAL range(0, len(f) // 2) AS t(k)
"""

LINK_DEGREE_COUNTS_SQL = f"""
WITH edges AS ({PARSE_EDGES_SQL}),
ends AS (SELECT src AS title, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges)
SELECT title, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM ends GROUP BY title
"""

LINK_GRAPH_SUMMARY_SQL = f"""
WITH edges AS ({PARSE_EDGES_SQL}),
deg AS ({LINK_DEGREE_COUNTS_SQL})
SELECT (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS n_distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM deg) AS n_pages,
       (SELECT count(*) FROM deg WHERE out_degree = 0) AS n_no_out_links,
       (SELECT count(*) FROM deg WHERE in_degree = 0) AS n_no_in_links
"""

RELATED_PAGES_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({PARSE_EDGES_SQL})),
s AS (SELECT dst, count(*) AS n FROM e GROUP BY dst),
pairs AS (SELECT a.dst AS title, b.dst AS related_title, count(*) AS n_shared
          FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY a.dst, b.dst),
scored AS (SELECT title, related_title, n_shared, n_shared / (x.n + y.n - n_shared) AS score
           FROM pairs JOIN s x ON x.dst = title JOIN s y ON y.dst = related_title)
SELECT title, position, related_title, n_shared, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY title ORDER BY score DESC, n_shared DESC, related_title))::INTEGER AS position
  FROM scored)
WHERE position <= 10
"""

BUILD_RANK_STATE_SQL = f"""
SELECT src AS title, 10000.0::DOUBLE AS rank, list_sort(list(dst)) AS links
FROM ({PARSE_EDGES_SQL}) GROUP BY src
"""


def _pagerank_rounds_sql(rounds: int = PR.ROUNDS, start: str = "SELECT title, 10000.0::DOUBLE AS rank FROM v") -> str:
    """CTEs r0 .. r<rounds>, one per PageRank round, unrolled; ``start`` selects the ranks of r0."""
    ctes = [
        f"edges AS ({PARSE_EDGES_SQL})",
        "m AS (SELECT src, dst, count(*) AS m FROM edges GROUP BY src, dst)",
        "deg AS (SELECT src, sum(m) AS deg FROM m GROUP BY src)",
        "w AS (SELECT m.src, m.dst, m.m / deg.deg AS w FROM m JOIN deg USING (src))",
        "v AS (SELECT src AS title FROM edges UNION SELECT dst FROM edges)",
        f"r0 AS ({start})",
    ]
    for t in range(1, rounds + 1):
        ctes.append(
            f"r{t} AS (SELECT v.title, 1500.0 + 0.85 * coalesce(c.s, 0.0) AS rank FROM v LEFT JOIN "
            f"(SELECT w.dst, sum(w.w * r.rank) AS s FROM w JOIN r{t - 1} r ON r.title = w.src "
            f"GROUP BY w.dst) c ON c.dst = v.title)")
    return "WITH " + ",\n".join(ctes)


#: PageRank rounds 1-10 unrolled into CTEs r1 .. r10.
PAGERANK_ROUNDS_SQL = _pagerank_rounds_sql()

PAGERANK_RANKS_SQL = PAGERANK_ROUNDS_SQL + "\nSELECT title, rank FROM r10"

PAGERANK_ROUND_HISTORY_SQL = PAGERANK_ROUNDS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT title, {t}::INTEGER AS round, rank FROM r{t}" for t in range(1, PR.ROUNDS + 1))

PAGERANK_RANK_MASS_SQL = PAGERANK_ROUNDS_SQL + """,
h AS (""" + "\nUNION ALL ".join(
    f"SELECT title, {t}::INTEGER AS round, rank FROM r{t}" for t in range(1, PR.ROUNDS + 1)) + """),
s AS (SELECT DISTINCT src FROM edges)
SELECT round, count(*) AS n_vertices, sum(rank) AS rank_total,
       coalesce(sum(rank) FILTER (WHERE s.src IS NULL), 0.0) AS rank_dangling
FROM h LEFT JOIN s ON s.src = h.title GROUP BY round
"""

PAGERANK_TOP_PAGES_SQL = PAGERANK_ROUNDS_SQL + """
SELECT (row_number() OVER (ORDER BY rank DESC, title))::INTEGER AS position, title, rank
FROM r10 ORDER BY rank DESC, title LIMIT 100
"""

TEMPLATE_RANK_TOTALS_SQL = PAGERANK_ROUNDS_SQL + f""",
p AS (SELECT DISTINCT template, title FROM ({EXTRACT_TEMPLATES_SQL}))
SELECT p.template, count(*) AS n_titles, count(r.rank) AS n_ranked, sum(r.rank) AS rank_sum,
       first(p.title ORDER BY r.rank DESC, p.title) FILTER (WHERE r.rank IS NOT NULL) AS top_title
FROM p LEFT JOIN r10 r ON r.title = p.title GROUP BY p.template
"""

_SAVED_SQL = f"SELECT title, max(rank) AS old_rank FROM ({PARSE_SAVED_STATE_SQL}) GROUP BY title"

PAGERANK_UPDATE_SQL = _pagerank_rounds_sql(
    start=f"SELECT title, coalesce(old_rank, 10000.0) AS rank FROM v LEFT JOIN ({_SAVED_SQL}) USING (title)") + f"""
SELECT title, old_rank, rank FROM r10 LEFT JOIN ({_SAVED_SQL}) USING (title)
"""
