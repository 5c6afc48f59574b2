"""A stored table that holds each page once, in its last exported version.

The table is a folder. :func:`load_dumps` fills it from the full dumps,
:func:`apply_exports` brings it up to date with the files of later exports, and
:func:`current_pages` reads it.

Pages are dealt over parts by a hash of their title. An update reads and
rewrites only the parts that its pages fall into, in a new folder of its own::

    <store>/000002-5c1e.../pages/part=17/...   new content of part 17
    <store>/000002-5c1e.../files/...           the files that this update applied

The list of files is written last. Until it is complete the update does not
exist: readers pass over it, and the next run applies the same files again. A
file is applied once, and every page carries its place in the order of export,
so neither a stop nor a repeated or late delivery changes the result. One job at
a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiflow.jobs.pages import pages_table
from wikiflow.operators import pages as P
from wikiflow.plans.storage import exists, file_system, written
from wikiflow.sources import files

#: Parts of a new store; an update rewrites whole parts.
PARTS = 256
PAGE = ["source", "start", "revision_ts", "categories", "crosslanguages"]
_SCHEMA = ("title string, exported boolean, source string, start long, revision_ts string, "
           "categories array<string>, crosslanguages array<string>")


def last_versions(records: DataFrame) -> DataFrame:
    """One row per title: its last record, full dumps before exports, then by ``source`` and ``start``."""
    return (records.groupBy("title").agg(F.max(F.struct("exported", *PAGE)).alias("last"))
            .select("title", "last.*"))


def _records(pages: DataFrame, exported: bool) -> DataFrame:
    """Records that can be current: well-formed, with a title and a revision."""
    return (P.usable_pages(pages, ("revision", "title"))
            .select("title", F.lit(exported).alias("exported"), F.col("dump").alias("source"), *PAGE[1:]))


def _folders(spark: SparkSession, path: str) -> list[str]:
    root, fs = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []


def _updates(spark: SparkSession, store: str) -> list[str]:
    """Folders of all finished updates, oldest first."""
    return [f"{store}/{name}" for name in _folders(spark, store) if exists(spark, f"{store}/{name}/files/_SUCCESS")]


def _newest_parts(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder with the current content of each part."""
    return {int(name.removeprefix("part=")): f"{update}/pages/{name}" for update in _updates(spark, store)
            for name in _folders(spark, f"{update}/pages") if name.startswith("part=")}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], _SCHEMA)


def _applied(spark: SparkSession, store: str) -> DataFrame | None:
    updates = _updates(spark, store)
    return spark.read.parquet(*(f"{u}/files" for u in updates)) if updates else None


def update(store: str, records: DataFrame, sources: DataFrame, parts: int = PARTS) -> None:
    """Merge ``records`` into the table and note ``sources`` (column ``source``) as applied.

    ``parts`` counts for a new store only.
    """
    spark, store = records.sparkSession, store.rstrip("/")
    before = _updates(spark, store)
    if before:
        parts = spark.read.parquet(f"{before[0]}/files").agg(F.max("parts")).first()[0] or parts
    part: Column = F.pmod(F.xxhash64("title"), F.lit(parts)).cast("int")
    new = written(last_versions(records).withColumn("part", part), "new-pages")
    touched = {r.part for r in new.select("part").distinct().collect()}  # at most ``parts``
    old = _read(spark, [folder for k, folder in _newest_parts(spark, store).items() if k in touched])
    target = f"{store}/{len(before) + 1:06d}-{uuid.uuid4().hex[:12]}"
    # a rebalanced part has one file, or several where it is large
    (last_versions(old.unionByName(new.drop("part"))).withColumn("part", part).hint("rebalance", "part")
     .write.partitionBy("part").parquet(f"{target}/pages"))
    sources.select("source", F.lit(parts).alias("parts")).write.parquet(f"{target}/files")


def load_dumps(spark: SparkSession, tables_dir: str, store: str, parts: int = PARTS) -> None:
    """Fill ``store`` from the full dumps, or do nothing for dumps that it already has."""
    pages = pages_table(spark, tables_dir)
    applied = _applied(spark, store)
    if applied is not None:
        pages = pages.join(applied.select(F.col("source").alias("dump")).distinct(), "dump", "left_anti")
    sources = pages.select(F.col("dump").alias("source")).distinct()
    if applied is None or sources.head(1):
        update(store, _records(pages, False), sources, parts)


def apply_exports(spark: SparkSession, store: str, folder: str, split_bytes: int | None = None) -> int:
    """Apply the files in and below ``folder`` that ``store`` has not seen; returns their number.

    A file counts as seen by its path below ``folder``; empty files are passed over.
    """
    root = file_system(spark, folder)[0].toUri().getPath().rstrip("/") + "/"
    below = F.substring("path", F.instr("path", root) + len(root), F.length("path"))
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select("path", below.alias("source")))
    applied = _applied(spark, store)
    if applied is not None:
        found = found.join(applied.select("source").distinct(), "source", "left_anti")
    new = found.collect()  # Spark's readers take the names of the files to read
    if new:
        reader = files.with_split_size(spark, split_bytes)
        pieces = files.read_dump_files(reader, [r.path for r in new], root=folder)
        update(store, _records(P.load_pages(pieces), True), spark.createDataFrame([(r.source,) for r in new], "source string"))
    return len(new)


def current_pages(spark: SparkSession, store: str) -> DataFrame:
    """``(title, source, start, revision_ts, categories, crosslanguages)``: each page in its last version."""
    return _read(spark, list(_newest_parts(spark, store.rstrip("/")).values())).select("title", *PAGE)


def category_changes(records: DataFrame) -> DataFrame:
    """``(title, version, source, start, revision_ts, added, removed)``: every record of a title as one of its versions.

    Versions count from 1 in the order of export. ``added`` and ``removed`` are
    the distinct categories, sorted, by which a version differs from the one
    before; the first differs from a page without any.
    """
    versions = Window.partitionBy("title").orderBy("exported", "source", "start")
    own = records.withColumn("categories", F.array_sort(F.array_distinct("categories")))
    before = F.coalesce(F.lag("categories").over(versions), F.array().cast("array<string>"))
    return (own.select("title", F.row_number().over(versions).alias("version"), "source", "start", "revision_ts", "categories", before.alias("before"))
            .select("title", "version", "source", "start", "revision_ts",
                    F.array_except("categories", "before").alias("added"), F.array_except("before", "categories").alias("removed")))


def page_changes(spark: SparkSession, tables_dir: str, folder: str, out: str, split_bytes: int | None = None) -> DataFrame:
    """Write the change log of the full dumps and the exports in ``folder`` to the new folder ``out``, and read it back."""
    pieces = files.read_dump_files(files.with_split_size(spark, split_bytes), folder, root=folder)
    records = _records(pages_table(spark, tables_dir), False).unionByName(_records(P.load_pages(pieces), True))
    category_changes(records).write.parquet(out)
    return spark.read.parquet(out)
