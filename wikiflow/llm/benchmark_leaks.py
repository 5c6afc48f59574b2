"""Find benchmark items inside documents: MinHash containment search, then exact shingle containment.

A short item inside a long document shares nearly all of its own shingles but
few of the document's, so the search probes with the item alone. Items are
partitioned by size. An item's sketch holds its shingles of smallest hash, as
many as its partition needs to be met with near certainty by any document that
holds the wanted share of it; a document that has one of them is a candidate.
Only sketches are searched for in all documents. The full shingle sets of
candidates are then compared. Everything is SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiflow.plans.storage import written
from wikiflow.sources.tables import read_table

WORDS = 5
CONTAINED = 0.8
#: Chance that a document holding just the wanted share of an item is not met by its sketch.
MISS = 1e-6
#: Item shingles or candidates up to this many are sent to every executor (a few MB); more are joined by a shuffle.
MOST_BROADCAST = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", "abcdefghijklmnopqrstuvwxyz     "


def shingle_hashes(text: str, sizes: Sequence[int]) -> Column:
    """Hashes of every run of as many words as one of ``sizes``; a shorter text is one run, a text without words has none."""
    words = F.filter(F.split(F.translate(text, _UPPER, _LOWER), " "), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    runs = lambda own, size: F.transform(F.sequence(F.lit(1), F.greatest(F.size(own) - size + 1, F.lit(1))), lambda at: F.xxhash64(F.slice(own, at, size)))
    # the outer array binds the word hashes once; named directly, they would be worked out again for every shingle
    return F.transform(F.array(hashed), lambda own: F.concat(*(runs(own, size) for size in sizes)))[0]


def _shingles(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """The columns of ``rows`` but ``text``, and one ``shingle`` per row."""
    spoken = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return spoken.select(*(c for c in rows.columns if c != "text"), F.explode(shingle_hashes("text", sizes)).alias("shingle"))


def item_sketches(items: DataFrame, size: int, contained: float, miss: float) -> DataFrame:
    """Distinct shingles of each item with its ``item_size`` and whether the item's sketch holds them.

    Partition ``k`` has the items of ``2 ** k`` to ``2 ** (k + 1) - 1`` shingles.
    An item of ``n`` shingles that is contained lacks at most ``(1 - contained) * n``,
    so ``s`` sketch shingles are all lacking with a chance below ``(1 - contained) ** s``;
    small items need no more than the shingles they can lack and one.
    """
    distinct = _shingles(items, [size]).distinct()
    whole = Window.partitionBy("id")
    low = F.floor(F.log2("item_size")).cast("int")
    lacking = F.floor((1 - contained) * F.pow(F.lit(2.0), low + 1)) + 1
    enough = F.ceil(F.log(F.lit(miss)) / F.log(F.lit(1 - contained)))
    return (distinct.withColumn("item_size", F.count(F.lit(1)).over(whole))
            .withColumn("place", F.row_number().over(whole.orderBy(F.xxhash64("shingle"), "shingle")))
            .select(F.col("id").alias("item_id"), "shingle", "item_size",
                    (F.col("place") <= F.least(lacking, enough)).alias("in_sketch")))


def find_contained(docs: DataFrame, items: DataFrame, size: int = WORDS, contained: float = CONTAINED,
                   miss: float = MISS) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds at least ``contained`` of the item's shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Rows without an id or without words
    match nothing. Rows that repeat an id count as one text. An item of fewer
    than ``size`` words is found wherever its words stand in a row. Returns also
    ``shared`` and ``item_size`` in shingles and ``containment``.
    """
    named = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").alias("id"), "text")
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    bounded = lambda rows: F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows
    sketches = written(item_sketches(named, size, contained, miss), "item-sketches")
    n_words = F.size(F.filter(F.split(F.translate("text", _UPPER, _LOWER), " "), lambda w: w != ""))
    # runs as long as the items are: nearly always only ``size``
    sizes = sorted(r[0] for r in named.select(F.least(n_words, F.lit(size))).distinct().collect() if r[0]) or [size]

    candidates = written(_shingles(texts, sizes).join(bounded(sketches.where("in_sketch")), "shingle").select("doc_id", "item_id").distinct(), "leak-candidates")
    probed = texts.join(bounded(candidates.select("doc_id").distinct()), "doc_id")
    shared = (_shingles(probed, sizes).join(bounded(sketches), "shingle").select("doc_id", "item_id", "shingle", "item_size").distinct()
              .join(bounded(candidates), ["doc_id", "item_id"], "left_semi"))
    return (shared.groupBy("doc_id", "item_id").agg(F.first("item_size").alias("item_size"), F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= F.lit(contained) * F.col("item_size"))
            .select("doc_id", "item_id", "shared", "item_size", (F.col("shared") / F.col("item_size")).alias("containment")))


def without_leaks(docs: DataFrame, items: DataFrame, **how: float) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    leaks = find_contained(docs, items, **how).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaks, F.col("doc_id") == F.col("_leaked"), "left_anti")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark items found in ``documents``."""
    return find_contained(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
