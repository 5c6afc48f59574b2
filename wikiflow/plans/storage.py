"""Durable intermediate tables in the shared checkpoint folder.

Several reports share one expensive intermediate (the parsed page table, the
PageRank rounds). It is written once, as Parquet, to a folder named after
the inputs it came from (path, size and modification time of every file), and
every later report in any session reads it back. Writing goes to a fresh folder that is
renamed into place, so a crashed or concurrent writer never leaves a
half-written table behind under the final name.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wikiflow.session import checkpoint_dir, scratch_path


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Part of every stored table's folder name. Raise it when a change to the code
#: changes what stored tables hold, so that older ones are not read again.
FORMAT_VERSION = 3


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short hash of the path, size and modification time of every file below ``paths``.

    File hashes are added up, so the listing order does not matter and the
    names of many files are never held together.
    """
    total = 0
    for path in paths:
        p, fs = file_system(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            entry = f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}"
            total += int.from_bytes(hashlib.sha1(entry.encode()).digest(), "big")
    return hashlib.sha1(f"{FORMAT_VERSION}|{total}".encode()).hexdigest()[:16]


def work_dir(spark: SparkSession, name: str, inputs: Sequence[str], params: str = "") -> str:
    """The folder holding intermediate ``name`` derived from ``inputs`` with ``params``."""
    key = input_fingerprint(spark, inputs)
    if params:
        key += "-" + hashlib.sha1(params.encode()).hexdigest()[:8]
    return f"{checkpoint_dir(spark).rstrip('/')}/wikiflow/{name}/{key}"


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


_SCOPES: list[list[DataFrame]] = []


def share(df: DataFrame) -> DataFrame:
    """Persist ``df`` that several branches of one plan read, so its input is read once.

    Branches that prune different columns cannot reuse each other's
    exchanges, so without this every branch would scan the input again.
    Blocks spill to disk; a lost executor's blocks are recomputed from
    lineage. Inside :func:`release_after` the data is released when the
    block ends; otherwise it lives until ``unpersist`` or the session ends.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _SCOPES:
        _SCOPES[-1].append(df)
    return df


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared scratch space, and read back.

    Unlike :func:`share` this takes no executor memory, and a lost executor
    costs nothing. The folder stays for as long as results read from it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def release_after() -> Iterator[None]:
    """Unpersist every DataFrame :func:`share` persisted inside the block."""
    scope: list[DataFrame] = []
    _SCOPES.append(scope)
    try:
        yield
    finally:
        _SCOPES.pop()
        for df in scope:
            df.unpersist()


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside the block, Spark deletes the shuffle files of each query as soon as it ends.

    Otherwise they stay until the driver happens to collect the garbage, so
    queries that follow each other add up on disk.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table at ``path``, building and writing it first if it is missing.

    The staging folder's name starts with an underscore: should a concurrent
    writer finish first, the move puts it inside the finished table, where
    readers pass over it until it is deleted.
    """
    if not exists(spark, f"{path}/_SUCCESS"):
        target, fs = file_system(spark, path)
        staging_name = f"_staging-{target.getName().replace('=', '-')}-{uuid.uuid4().hex[:12]}"
        staging = f"{target.getParent().toString()}/{staging_name}"
        with release_after():
            build().write.parquet(staging)
        staged = file_system(spark, staging)[0]
        moved = fs.rename(staged, target)
        if not exists(spark, f"{path}/_SUCCESS"):
            raise RuntimeError(f"could not move {staging} to {path}")
        leftover = file_system(spark, f"{path}/{staging_name}")[0] if moved else staged
        if fs.exists(leftover):
            fs.delete(leftover, True)  # another writer finished first; drop our own copy
    return spark.read.parquet(path)
