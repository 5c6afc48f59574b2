"""PageRank over a link graph, and rounds over saved adjacency state.

The formula is the unnormalised one of Brin and Page, scaled::

    r0(v)   = scale
    r(v)    = scale * (1 - d) + d * sum over edges u->v of r(u) / outdegree(u)

Duplicate edges and self-loops count in both the degree and the sum. A page
without out-links passes nothing on (its rank is lost, not redistributed),
and a page without in-links scores ``scale * (1 - d)``. There is no
convergence test: a fixed number of rounds runs.

Plan per round: the edges, folded to ``(src, dst, weight)``, are computed
once, hash-partitioned by source and persisted, so no round moves them again.
A source's edges lie in buckets of about ``BUCKET_EDGES`` targets, and its
rank is sent to each of them; most sources have one bucket. Contributions are
summed per target with map-side partial aggregation (hubs collapse before the
shuffle) and joined to all vertices, which are persisted by title. Each
round's ranks are written to the durable state folder (or checkpointed), which
cuts the lineage and lets a stopped run resume at the last finished round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiflow.operators.links import edge_multiplicities
from wikiflow.operators.pages import sorted_values_by_key
from wikiflow.plans.storage import exists, file_system, release_after, share, stored_table
from wikiflow.session import checkpoint_dir

SCALE = 10000.0
DAMPING = 0.85
ROUNDS = 10

RANKS_SCHEMA = "title string, rank double"
STATE_SCHEMA = "title string, rank double, links array<string>"


#: Distinct targets of one source that share a join bucket.
BUCKET_EDGES = 100_000


def prepare_graph(edges: DataFrame, bucket_edges: int = BUCKET_EDGES) -> tuple[DataFrame, DataFrame]:
    """``(shares, vertices)`` for the PageRank loop.

    ``shares(src, bucket, dst, w)`` holds each distinct edge once with
    ``w = copies / outdegree(src)``, partitioned by ``(src, bucket)``.
    ``vertices(title, deg, buckets)`` holds every page, its out-degree and the
    number of buckets its edges lie in, ``ceil(distinct targets / bucket_edges)``,
    partitioned by title. Both are persisted.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    m = share(edge_multiplicities(edges))  # read by vertices and shares
    ends = (m.select(F.col("src").alias("title"), "m", F.lit(1).alias("out"))
            .unionByName(m.select(F.col("dst").alias("title"), F.lit(0).cast("long").alias("m"), F.lit(0).alias("out"))))
    vertices = share(ends.groupBy("title").agg(F.sum("m").alias("deg"), F.sum("out").alias("out"))
                     .select("title", "deg", F.ceil(F.col("out") / F.lit(bucket_edges)).cast("int").alias("buckets"))
                     .repartition(parts, "title"))
    out = vertices.where(F.col("buckets") > 0).select(F.col("title").alias("src"), "deg", "buckets")
    # a source in several buckets has more than bucket_edges targets, so few are, and every task may know them
    several = F.broadcast(out.where(F.col("buckets") > 1).select("src", "buckets"))
    placed = (m.join(several, "src", "left")
              .select("src", F.coalesce(F.pmod(F.hash("dst"), F.col("buckets")), F.lit(0)).alias("bucket"), "dst", "m")
              .repartition(parts, "src", "bucket"))
    # the edges move once, to where they stay; one degree for each bucket follows them
    degrees = (out.select("src", "deg", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
               .repartition(parts, "src", "bucket"))
    shares = placed.join(degrees, ["src", "bucket"]).select("src", "bucket", "dst", (F.col("m") / F.col("deg")).alias("w"))
    return share(shares), vertices


def pagerank_round(shares: DataFrame, vertices: DataFrame, ranks: DataFrame,
                   damping: float = DAMPING, scale: float = SCALE) -> DataFrame:
    """One round: ``ranks(title, rank, buckets)`` -> the same columns for every vertex."""
    sent = (ranks.where(F.col("buckets") > 0)
            .select("title", "rank", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket")))
    contrib = (shares.join(sent, (shares["src"] == sent["title"]) & (shares["bucket"] == sent["bucket"]))
               .groupBy("dst").agg(F.sum(F.col("w") * F.col("rank")).alias("s")))
    return (vertices.join(contrib, vertices["title"] == contrib["dst"], "left")
            .select("title", (F.lit(scale * (1.0 - damping))
                              + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank"),
                    "buckets"))


def _round_path(state_dir: str, t: int) -> str:
    return f"{state_dir.rstrip('/')}/round={t:04d}"


def finished_rounds(spark, state_dir: str) -> list[int]:
    """Rounds whose state was completely written (the writer's ``_SUCCESS`` marker exists)."""
    p, fs = file_system(spark, state_dir)
    if not fs.exists(p):
        return []
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("round="):
            t = int(name.split("=", 1)[1])
            if exists(spark, f"{_round_path(state_dir, t)}/_SUCCESS"):
                done.append(t)
    return sorted(done)


def pagerank(edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
             scale: float = SCALE, state_dir: str | None = None,
             bucket_edges: int = BUCKET_EDGES, start_ranks: DataFrame | None = None) -> DataFrame:
    """Ranks ``(title, rank)`` of every vertex after ``rounds`` rounds.

    Vertices start at ``scale``, or at their rank in ``start_ranks`` (``title``
    once each) where it has one.

    With ``state_dir``, round ``t`` is written to ``state_dir/round=t`` and a
    rerun continues after the last round found complete there. Without it,
    each round is checkpointed to the session's checkpoint folder.
    """
    spark = edges.sparkSession
    if state_dir is None:
        checkpoint_dir(spark)
    elif rounds in finished_rounds(spark, state_dir):
        # every round is stored already: no need to prepare the graph
        return spark.read.schema(RANKS_SCHEMA).parquet(_round_path(state_dir, rounds))
    with release_after():
        shares, vertices = prepare_graph(edges, bucket_edges)
        for df in (vertices, shares):
            df.count()  # once filled, a cache reports its partitioning, and no round shuffles it again
        start = 0
        ranks = vertices.select("title", F.lit(scale).alias("rank"), "buckets")
        if start_ranks is not None:
            known = start_ranks.select("title", F.col("rank").alias("_known"))
            ranks = (ranks.join(known, "title", "left")
                     .select("title", F.coalesce("_known", "rank").alias("rank"), "buckets"))
        if state_dir:
            done = [t for t in finished_rounds(spark, state_dir) if t <= rounds]
            if done:
                start = done[-1]
                stored = spark.read.schema(RANKS_SCHEMA).parquet(_round_path(state_dir, start))
                ranks = stored.join(vertices, "title")
        for t in range(start + 1, rounds + 1):
            ranks = pagerank_round(shares, vertices, ranks, damping, scale)
            if state_dir:
                ranks = stored_table(spark, _round_path(state_dir, t), lambda new=ranks: new)
            else:
                ranks = ranks.checkpoint(eager=True)
    # the cached graph is released here; the ranks come from durable storage
    return ranks.select("title", "rank")


def round_history(spark, state_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """``(title, round, rank)`` for rounds 1..``rounds`` from a state folder."""
    paths = [_round_path(state_dir, t) for t in range(1, rounds + 1)]
    return (spark.read.option("basePath", state_dir.rstrip("/")).parquet(*paths)
            .select("title", F.col("round").cast("int").alias("round"), "rank"))


def rank_mass(history: DataFrame, edges: DataFrame) -> DataFrame:
    """Per round: vertices, total rank, and rank held by vertices that are never a src."""
    sources = edges.select(F.col("src").alias("title")).distinct().withColumn("is_src", F.lit(True))
    return (history.join(sources, "title", "left")
            .groupBy("round")
            .agg(F.count(F.lit(1)).alias("n_vertices"),
                 F.sum("rank").alias("rank_total"),
                 F.coalesce(F.sum(F.when(F.col("is_src").isNull(), F.col("rank"))), F.lit(0.0))
                 .alias("rank_dangling")))


def round_deltas(history: DataFrame, scale: float = SCALE) -> DataFrame:
    """Per round: how much ranks moved since the previous round.

    ``(round, n_vertices, max_change, mean_change)`` with absolute changes;
    round 1 compares with the starting rank ``scale``. The history has a title
    once in each round; it moves once, so that a title's rounds lie together.
    """
    rounds = Window.partitionBy("title").orderBy("round")
    prev = F.when(F.lag("round").over(rounds) == F.col("round") - 1, F.lag("rank").over(rounds))
    change = F.abs(F.col("rank") - F.coalesce("prev", F.when(F.col("round") == 1, F.lit(scale))))
    return (history.select("round", "rank", prev.alias("prev"))
            .groupBy("round")
            .agg(F.count(F.lit(1)).alias("n_vertices"),
                 F.max(change).alias("max_change"),
                 F.avg(change).alias("mean_change")))


def top_pages(ranks: DataFrame, k: int = 100) -> DataFrame:
    """``(position, title, rank)`` of the ``k`` highest ranks, ties by title.

    ``orderBy().limit(k)`` runs as a distributed top-k (each task keeps k
    rows); only those k rows are numbered.
    """
    top = ranks.orderBy(F.desc("rank"), F.asc("title")).limit(k)
    w = Window.orderBy(F.desc("rank"), F.asc("title"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "title", "rank")


# ---- saved adjacency state ------------------------------------------------

def build_state(edges: DataFrame, scale: float = SCALE) -> DataFrame:
    """Adjacency state ``(title, rank, links)``: one row per src, links sorted, copies kept."""
    return (sorted_values_by_key(edges, "src", "dst", "links")
            .select(F.col("src").alias("title"), F.lit(scale).alias("rank"), "links"))


def state_round(state: DataFrame, damping: float = DAMPING, scale: float = SCALE) -> DataFrame:
    """One round over state rows ``(title, rank, links)``, which may repeat a title.

    Every row with links sends ``rank / len(links)`` to each link occurrence.
    The new state has a row per title that receives a share or owns links;
    its links are those of all its old rows, concatenated. A title with
    neither disappears. The state is read once, and shares and link lists
    meet in one shuffle.
    """
    # one pass over the state: each row emits itself (with its links) and one
    # share per link occurrence; a single aggregation puts them together
    n_links = F.size("links")
    own = F.struct(F.col("title").alias("title"), F.lit(None).cast("double").alias("got"),
                   F.col("links").alias("links"))
    sent = F.transform("links", lambda link: F.struct(
        link.alias("title"), (F.col("rank") / n_links).alias("got"),
        F.lit(None).cast("array<string>").alias("links")))
    rows = state.select(F.inline(F.concat(F.array(own), sent)))
    return (rows.groupBy("title")
            .agg(F.sum("got").alias("got"), F.count("got").alias("n_got"),
                 F.flatten(F.collect_list("links")).alias("links"))
            .where((F.col("n_got") > 0) | (F.size("links") > 0))
            .select("title",
                    (F.lit(scale * (1.0 - damping))
                     + F.lit(damping) * F.coalesce(F.col("got"), F.lit(0.0))).alias("rank"),
                    F.array_sort("links").alias("links")))


def advance_state(state: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
                  scale: float = SCALE, state_dir: str | None = None) -> DataFrame:
    """Run ``rounds`` rounds from saved state, each round written or checkpointed."""
    spark = state.sparkSession
    start = 0
    if state_dir:
        done = [t for t in finished_rounds(spark, state_dir) if t <= rounds]
        if done:
            start = done[-1]
            state = spark.read.schema(STATE_SCHEMA).parquet(_round_path(state_dir, start))
    else:
        checkpoint_dir(spark)
    for t in range(start + 1, rounds + 1):
        state = state_round(state, damping, scale)
        if state_dir:
            state = stored_table(spark, _round_path(state_dir, t), lambda new=state: new)
        else:
            state = state.checkpoint(eager=True)
    return state
