"""Readers for raw text inputs: line files and XML dump files.

Both use Spark's text source, which splits files by size
(``spark.sql.files.maxPartitionBytes``), so one huge file is read by many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiflow.operators.framing import PAGE_START
from wikiflow.plans.storage import file_system


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One ``line`` per line of the files or folders, blank lines included."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("value").alias("line"))


def with_split_size(spark: SparkSession, split_bytes: int | None) -> SparkSession:
    """A session that cuts files for reading at ``split_bytes``, or ``spark`` itself without a size.

    Spark takes the size from the session, not from the reader. The new session
    has the same settings and shares everything else.
    """
    if split_bytes is None:
        return spark
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    return reader


def read_dump_files(spark: SparkSession, paths: str | Sequence[str],
                    start_tag: str = PAGE_START, root: str | None = None) -> DataFrame:
    """Dump files as ordered pieces ``(dump, chunk_no, text)`` for the page framer.

    The text source cuts each file at every ``start_tag`` (record delimiter),
    so a page record always lies inside one piece and the framer never has to
    stitch pieces. The tag is put back in front of every piece but a file's
    first, plain or compressed; only a start tag at the very end of a file,
    which opens no record, is left out. ``dump`` is the file's name, or its
    full path where files of several folders share the name. With ``root``, a
    folder above all ``paths``, nested folders are read as well and ``dump`` is
    the file's path below it.

    Piece numbers are dense per file: each file split numbers its rows from
    the split's first row id, and per-split row counts (one small row per
    split) are summed in file order.
    """
    raw = (spark.read.option("lineSep", start_tag).option("recursiveFileLookup", root is not None)
           .text(paths if isinstance(paths, str) else list(paths))
           .select(F.col("value").alias("text"),
                   F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_name").alias("name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("rid")))
    splits = raw.groupBy("path", "name", "block").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n_rows"))
    # one row per split, so these windows are bounded by file size / split size and by files of one name
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    same_name = Window.partitionBy("name")
    if root is None:
        dump = F.when(F.min("path").over(same_name) == F.max("path").over(same_name), F.col("name")).otherwise(F.col("path"))
    else:
        folder = file_system(spark, root)[0].toUri().getPath().rstrip("/") + "/"
        path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))  # Spark gives paths in their encoded form
        dump = F.substring(path, F.instr(path, folder) + len(folder), F.length(path))
    splits = splits.select(
        "path", "block", "first_rid",
        F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("rows_before"), dump.alias("dump"))
    pieces = (raw.join(splits, ["path", "block"])
              .withColumn("chunk_no", F.col("rows_before") + F.col("rid") - F.col("first_rid")))
    return pieces.select(
        "dump", "chunk_no",
        F.when(F.col("chunk_no") > 0, F.concat(F.lit(start_tag), "text"))
        .otherwise(F.col("text")).alias("text"))
