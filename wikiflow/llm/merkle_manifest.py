"""A Merkle tree over a table: one digest for all its rows, and a short proof for each.

Rows are leaves. Those of one group make a tree of their own, and the roots of
all groups make the last tree, so a group can also be checked alone. Each step
up is one aggregation: conditional aggregates spread the children of a parent
into one column per slot, and the columns together give the parent's digest.
The same rows, read without a child's own column, hold its siblings. Every
level is written once and has a third of the rows of the one below, so no task
sees more than its share of a group, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiflow.plans.ordering import with_position
from wikiflow.session import scratch_path

#: Children of a node.
FANOUT = 3
_SLOTS = [f"slot{k}" for k in range(FANOUT)]
_NO_PATH = "array<struct<before string, after string>>"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row: each field as its UTF-8 byte count, ``:`` and its value, or ``-`` where it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column | str, path: Column | str = "path") -> Column:
    """The root that ``digest`` leads to: each step hashes it between the siblings that ``path`` holds."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all siblings on the way from a leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _climb(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The levels above ``nodes``, lowest first; the last one has a single row for each tree.

    ``nodes`` has ``tree``, ``place`` (from 0), ``width`` (nodes of that tree on
    this level) and ``digest``. A tree that is down to one node is passed on as it is.
    """
    levels = []
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        slots = [F.max(F.when(F.col("place") % FANOUT == k, F.col("digest"))).alias(slot) for k, slot in enumerate(_SLOTS)]
        parents = (nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
                   .agg(F.max("width").alias("below"), *slots)
                   .withColumn("width", F.ceil(F.col("below") / FANOUT))
                   .withColumn("digest", F.when(F.col("below") > 1, F.sha2(F.concat_ws("", *_SLOTS), 256)).otherwise(F.col(_SLOTS[0]))))
        parents.write.parquet(f"{folder}/{len(levels)}")
        nodes = nodes.sparkSession.read.parquet(f"{folder}/{len(levels)}")
        levels.append(nodes)
        widest = -(-widest // FANOUT)
    return levels


def _descend(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add to ``nodes`` the ``top`` digest of their tree and the ``path`` of siblings up to it."""
    if not levels:
        return nodes.withColumn("top", F.col("digest")).withColumn("path", F.array().cast(_NO_PATH))
    over = _descend(levels[0], levels[1:])
    # the parents' columns get names of their own, as the nodes may be parents too
    above = over.select("tree", F.col("place").alias("up"), "top", F.col("path").alias("further"), F.col("below").alias("among"),
                        *(F.col(slot).alias(f"child{k}") for k, slot in enumerate(_SLOTS)))
    own = F.col("place") % FANOUT
    others = lambda keep: F.concat_ws("", *(F.when(keep(k), F.col(f"child{k}")) for k in range(FANOUT)))
    step = F.struct(others(lambda k: own > k).alias("before"), others(lambda k: own < k).alias("after"))
    return (nodes.withColumn("up", F.floor(F.col("place") / FANOUT)).join(above, ["tree", "up"])
            .withColumn("path", F.when(F.col("among") > 1, F.concat(F.array(step), "further")).otherwise(F.col("further")))
            .drop("up", "further", "among", *(f"child{k}" for k in range(FANOUT))))


def with_proofs(leaves: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row of ``leaves``.

    The leaves of each value of ``group`` ascend by ``order`` and, where that is
    equal, by ``digest``; the groups ascend by their value in UTF-8 bytes. Null
    comes first in both. All rows stay, repeated ones too; an empty table gives
    an empty one. ``path`` has a step for each level, the leaf's first: the
    digests ``before`` and ``after`` the row's own. Other columns are kept,
    except those named like a result.
    """
    spark = leaves.sparkSession
    folder = scratch_path(spark, "manifest")
    kept = leaves.drop("subroot", "root", "path")
    rows = kept.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*kept.columns).alias("row"))
    rows = with_position(rows, [F.col("group"), F.col("order"), F.col("digest")], "at")
    groups = rows.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("width"))
    groups = with_position(groups, [F.col("group")], "tree")
    (rows.join(groups.withColumnRenamed("group", "same"), F.col("group").eqNullSafe(F.col("same")))
     .select("tree", (F.col("at") - F.col("first")).alias("place"), "width", "digest", "row").write.parquet(f"{folder}/leaves"))
    nodes = spark.read.parquet(f"{folder}/leaves")

    levels = _climb(nodes, f"{folder}/rows")
    subroots = (levels[-1] if levels else nodes).select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(groups.count()).alias("width"), "digest")
    upper = _descend(subroots, _climb(subroots, f"{folder}/groups")).select(
        (F.col("place") + 1).alias("tree"), F.col("top").alias("root"), F.col("path").alias("upper"))
    return _descend(nodes, levels).join(upper, "tree").select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "upper").alias("path"))
