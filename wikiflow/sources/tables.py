"""Readers for the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.plans.storage import exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    With ``spread=True`` a scan that yields fewer partitions than the cluster
    has cores (a small file stored as one row group) is redistributed round
    robin, so that CPU-heavy per-row work (XML parsing, tokenizing) runs on
    every core. Large inputs already scan as many splits and are left alone:
    no shuffle is added for them.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if spread:
        df = spread_rows(df)
    return df


def line_table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the lines of ``name`` lie: ``<name>.parquet`` if present, else the text files ``<name>``."""
    table = table_path(tables_dir, name)
    return table if exists(spark, table) else f"{tables_dir.rstrip('/')}/{name}"


def read_line_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """``line`` and further ``columns`` of a stored table, or the lines of text files.

    Exported line files (one infobox, edge-list, state, ranking or corpus line
    per line of text) can be dropped into the tables folder as a file or folder
    named ``name``; the text source splits them by size. There, a column
    ``run`` is the name of the line's file, and any other column is null.
    """
    path = line_table_path(spark, tables_dir, name)
    if path == table_path(tables_dir, name):
        return spread_rows(spark.read.parquet(path).select("line", *columns))
    from_file = {"run": F.col("_metadata.file_name")}
    return spread_rows(spark.read.text(path).select(
        F.col("value").alias("line"), *[from_file.get(c, F.lit(None).cast("long")).alias(c) for c in columns]))


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan is too coarse to use them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
