"""Move a table into new shards at the least cost: a minimum-cost flow, then a rewrite of what changed.

Old shards are the table's files. Every new shard takes a fixed number of
rows, so counts differ by one at most. A flow from the old shards' rows to the
new shards' places decides how many rows each sends to each; staying costs
nothing, and a moved row costs its shard's mean size. Where there are more files
than new shards, those with the most to keep stay in place. All rows of the
others must move and cost the same wherever they go, so the flow takes them
together: its size depends on the new shards, not on the number of files. Within a file the largest
rows stay and the smallest move. Rows are numbered block by block, so no file
is ordered in a single task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table

#: Rows of a block, about, and of a written file.
BLOCK_ROWS = 100_000
#: Rows up to which the list of moves is sent to every executor (about 260 bytes each, measured).
MOST_BROADCAST = 1_000_000


def cheapest_flow(supply: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts from each source to each sink that use up ``supply`` within ``room`` at the least total ``cost``.

    Sends as much as fits along the cheapest path that is left, which may take
    back earlier amounts, until nothing remains. ``sum(supply) <= sum(room)``.
    """
    supply, room = supply.astype(np.int64), room.astype(np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        to_source = np.where(supply > 0, 0.0, np.inf)
        back = np.full(len(supply), -1)  # the sink that gives an amount back to a source
        to_sink, via = np.full(len(room), np.inf), np.zeros(len(room), np.int64)
        while True:
            through = to_source[:, None] + cost
            nearest = through.argmin(axis=0)
            closer = through[nearest, np.arange(len(room))] < to_sink - 1e-9  # a tie keeps the path it has
            via[closer] = nearest[closer]
            to_sink[closer] = through[nearest, np.arange(len(room))][closer]
            returned = np.where(flow > 0, to_sink - cost, np.inf)
            best = returned.argmin(axis=1)
            value = returned[np.arange(len(supply)), best]
            better = value < to_source - 1e-9
            if not better.any():
                break
            to_source[better], back[better] = value[better], best[better]
        sink = int(np.where(room > 0, to_sink, np.inf).argmin())
        path, at = [], sink
        while True:
            source = int(via[at])
            path.append((source, at, 1))
            if back[source] < 0:
                break
            at = int(back[source])
            path.append((source, at, -1))
        amount = min([supply[source], room[sink], *(flow[s, t] for s, t, way in path if way < 0)])
        for s, t, way in path:
            flow[s, t] += way * amount
        supply[source] -= amount
        room[sink] -= amount
    return flow


def plan_moves(rows: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """Rows that each old shard (``rows``, of mean ``size``) sends to each new one; shard k takes the place of old shard k."""
    least, more = divmod(int(rows.sum()), shards)
    same = np.arange(min(len(rows), shards))
    # a shard with one row more goes where that row can stay, the dearest first
    saved = np.zeros(shards)
    saved[same] = np.where(rows[same] > least, np.maximum(size[same], 1.0), 0)
    room = np.full(shards, least)
    room[np.argsort(-saved, kind="stable")[:more]] += 1
    cost = np.repeat(np.maximum(size, 1.0)[:, None], shards, axis=1)
    cost[same, same] = 0
    return cheapest_flow(rows, room, cost)


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``: each row's place in its shard ``old``, larger rows (``size``) first, from 0 without gaps.

    Rows of about one size (four classes to each doubling) are dealt into
    blocks; blocks are counted, and rows are numbered inside their block.
    """
    rows = rows.withColumn("kind", -F.floor(4 * F.log2(F.greatest("size", F.lit(1)).cast("double"))))
    kinds = rows.groupBy("old", "kind").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    rows = (rows.join(kinds, ["old", "kind"])
            .withColumn("block", F.pmod(F.xxhash64("file", "row"), F.col("blocks"))))
    order = Window.partitionBy("old").orderBy("kind", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("old", "kind", "block").count()
              .select("old", "kind", "block", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("old", "kind", "block").orderBy("file", "row")) - 1
    return (rows.withColumn("inside", inside).join(before, ["old", "kind", "block"])
            .select("file", "row", "old", (F.col("before") + F.col("inside")).alias("at")))


def reshard(table: DataFrame, shards: int, folder: str, size: Column) -> DataFrame:
    """Deal the rows of ``table``, read from Parquet files, into ``shards`` of equal row counts (at most one apart).

    Writes every shard that differs from an old file to ``folder`` and leaves
    the others where they are. Returns all rows with their columns, ``shard``
    and ``slot`` (from 0 without gaps), which replace columns of these names.
    Rows are told apart by their place in the files, so nulls and repeated rows
    keep their own slots.
    """
    spark = table.sparkSession
    table = table.drop("shard", "slot").select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sized = table.select(F.col("_file").alias("file"), F.col("_row").alias("row"), size.alias("size"))
    sized.groupBy("file").agg(F.count(F.lit(1)).alias("n"), F.avg("size").alias("size")).write.parquet(f"{folder}/_files")
    files = spark.read.parquet(f"{folder}/_files")
    total = files.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    staying = F.least("n", F.lit(-(-total // shards))) * F.greatest("size", F.lit(1.0))
    old = sorted(files.orderBy(staying.desc(), "file").limit(shards).collect(), key=lambda r: r.file)  # at most one per new shard
    names = spark.createDataFrame([(r.file, i) for i, r in enumerate(old)], "file string, old int")
    rows = sized.join(F.broadcast(names), "file", "left").fillna(len(old), "old")
    counts, sizes = [r.n for r in old], [r.size for r in old]
    if total > sum(counts):  # the rows of all other files
        counts, sizes = [*counts, total - sum(counts)], [*sizes, 1.0]
    flow = plan_moves(np.array(counts, np.int64), np.array(sizes, float), shards)
    filled = np.cumsum(flow, axis=0) - flow  # rows that earlier old shards put into each new one
    spans, changed = [], [k for k in range(shards) if flow[:, k].any()]
    for i, n in enumerate(counts):
        at = 0
        for k in sorted(np.flatnonzero(flow[i]).tolist(), key=lambda k: (k != i, k)):
            amount = int(flow[i, k])
            spans.append((i, k, at, at + amount, int(filled[i, k])))
            at += amount
            if i < len(old) and amount == n == flow[:, k].sum():
                changed.remove(k)
    # one row per flow between two shards: its number depends on ``shards`` alone
    spans = F.broadcast(spark.createDataFrame(spans, "old int, shard int, low long, high long, first long"))
    moves = (numbered(rows).join(spans, "old").where("at >= low AND at < high")
             .select(F.col("file").alias("_file"), F.col("row").alias("_row"), "shard", (F.col("at") - F.col("low") + F.col("first")).alias("slot")))
    moves.write.parquet(f"{folder}/_moves")
    moves = spark.read.parquet(f"{folder}/_moves")
    if total <= MOST_BROADCAST:
        moves = F.broadcast(moves)
    placed = table.join(moves, ["_file", "_row"]).drop("_file", "_row")
    (placed.where(F.col("shard").isin(changed)).repartition("shard", F.floor(F.col("slot") / BLOCK_ROWS))
     .write.partitionBy("shard").parquet(f"{folder}/shards"))
    written = spark.read.schema(placed.schema).parquet(f"{folder}/shards")
    kept = [k for k in range(shards) if flow[:, k].any() and k not in changed]
    return written.unionByName(placed.where(F.col("shard").isin(kept))) if kept else written


def reshard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Deal all ``documents`` into new shards and report what the shards hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    return reshard(docs, shards, scratch_path(spark, "shards"), size).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
