"""Count reports kept current while new input files land in a folder.

Each stream is a Structured Streaming file source over a folder of Parquet
files. Every micro-batch runs the same batch operators as the reports and
writes its result as a delta under ``<state>/deltas/batch_id=<n>``; the
current counts are the deltas summed. Exactly-once without a transactional
sink:

* the streaming checkpoint records which files each batch read, so a
  restarted query replays an unfinished batch over the same files;
* a replayed batch overwrites its own ``batch_id`` folder, so it is never
  counted twice;
* dumps keep a ``seen`` list per batch: a dump delivered again under the
  same name in a later batch is skipped (only earlier batches are consulted,
  so a replay sees the same list);
* count reports also keep the counts table itself current: batch ``n``
  writes ``<state>/counts/batch_id=<n>`` = counts of batch ``n - 1`` plus its
  delta, so a reader takes the newest complete snapshot.

Records are counted under their own keys whenever they arrive (no watermark
drops late records), which is what count reports over dumps need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.operators.pages import load_pages
from wikiflow.plans.storage import release_after
from wikiflow.sources.tables import spread_rows

DUMP_SCHEMA = "dump string, chunk_no long, text string"
TEXT_SCHEMA = "doc_id long, line_no long, line string"
LINE_SCHEMA = "line string"

#: Bytes of dump files read together, so that many small dumps share the fixed cost of a batch.
DUMP_BATCH_BYTES = 256 << 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _batch_path(state_dir: str, kind: str, batch_id: int) -> str:
    return f"{state_dir.rstrip('/')}/{kind}/batch_id={batch_id}"


def _earlier(spark: SparkSession, state_dir: str, kind: str, batch_id: int) -> DataFrame | None:
    root = f"{state_dir.rstrip('/')}/{kind}"
    if not _exists(spark, root):
        return None
    return spark.read.parquet(root).where(F.col("batch_id") < batch_id)


def new_dumps(batch: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """Chunks of dumps not delivered in an earlier batch; records this batch's dumps."""
    spark = batch.sparkSession
    chunks = batch.dropDuplicates(["dump", "chunk_no"])
    seen = _earlier(spark, state_dir, "seen", batch_id)
    if seen is not None:
        chunks = chunks.join(seen.select("dump").distinct(), "dump", "left_anti")
    (chunks.select("dump").distinct()
     .write.mode("overwrite").parquet(_batch_path(state_dir, "seen", batch_id)))
    return chunks


def first_deliveries(batch: DataFrame) -> DataFrame:
    """Chunks of each dump's earliest ``file`` in the batch, so that two versions of a dump never mix."""
    first = batch.groupBy("dump").agg(F.min("file").alias("file"))  # one short row for each dump file
    return batch.join(F.broadcast(first), ["dump", "file"]).drop("file")


def _snapshot(spark: SparkSession, state_dir: str, batch_id: int, keys: Sequence[str],
              value: str = "n") -> None:
    """Counts after ``batch_id``: the previous batch's counts plus this batch's delta."""
    delta = spark.read.parquet(_batch_path(state_dir, "deltas", batch_id))
    parts = [delta.select(*keys, value)]
    prev = _batch_path(state_dir, "counts", batch_id - 1)
    if batch_id > 0 and _exists(spark, f"{prev}/_SUCCESS"):
        parts.append(spark.read.parquet(prev).select(*keys, value))
    elif batch_id > 0:
        # no snapshot of the previous batch (first run after an upgrade): use all deltas
        parts = [spark.read.parquet(f"{state_dir.rstrip('/')}/deltas")
                 .where(F.col("batch_id") <= batch_id).select(*keys, value)]
    total = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    (total.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))
     .write.mode("overwrite").parquet(_batch_path(state_dir, "counts", batch_id)))


def run_stream(spark: SparkSession, incoming: str, state_dir: str, schema: str,
               per_batch: Callable[[DataFrame, int], DataFrame], files_per_batch: int | None = 1,
               available_now: bool = True, processing_time: str | None = None,
               count_keys: Sequence[str] | None = None):
    """Run ``per_batch`` over every new file of ``incoming`` and store its deltas.

    ``available_now`` processes what is there and stops (a scheduled job);
    otherwise the query keeps running with ``processing_time`` triggers and
    is returned to the caller. With ``count_keys`` the deltas are counts
    ``(*count_keys, n)`` and the counts table is brought up to date after
    every batch. Without ``files_per_batch`` a batch takes files of about
    :data:`DUMP_BATCH_BYTES`. ``per_batch`` gets the columns of ``schema`` and
    ``file``, which orders the files by their arrival.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            with release_after():
                delta = per_batch(batch, batch_id)
                delta.write.mode("overwrite").parquet(_batch_path(state_dir, "deltas", batch_id))
            if count_keys:
                _snapshot(spark, state_dir, batch_id, count_keys)
        finally:
            batch.unpersist()

    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", DUMP_BATCH_BYTES)
    writer = (spark.readStream.schema(schema).option(*size).parquet(incoming)
              .select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"))
              .writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=processing_time or "30 seconds").start()


def current_counts(spark: SparkSession, state_dir: str, keys: Sequence[str],
                   value: str = "n") -> DataFrame:
    """The counts table as of the last finished batch."""
    root = f"{state_dir.rstrip('/')}/counts"
    p, fs = _fs(spark, root)
    done = []
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
    if done:
        return spark.read.parquet(_batch_path(state_dir, "counts", max(done))).select(*keys, value)
    deltas = spark.read.parquet(f"{state_dir.rstrip('/')}/deltas")
    return deltas.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def current_rows(spark: SparkSession, state_dir: str, columns: Sequence[str]) -> DataFrame:
    """All rows appended so far (for append-only outputs such as a quarantine)."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/deltas").select(*columns)


def dump_counts_stream(spark: SparkSession, incoming: str, state_dir: str,
                       report: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None, **kw):
    """Stream dumps, skipping re-delivered dump names, and store ``report(pages)`` per batch."""
    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return report(load_pages(new_dumps(first_deliveries(batch), batch_id, state_dir)))
    return run_stream(spark, incoming, state_dir, DUMP_SCHEMA, per_batch, files_per_batch, **kw)


def rows_counts_stream(spark: SparkSession, incoming: str, state_dir: str, schema: str,
                       report: Callable[[DataFrame], DataFrame], **kw):
    """Stream rows (each complete on arrival) and store ``report(rows)`` per batch.

    A file may be readable by one task only, so its rows are spread over all cores first.
    """
    def per_batch(batch: DataFrame, _: int) -> DataFrame:
        return report(spread_rows(batch.drop("file")))
    return run_stream(spark, incoming, state_dir, schema, per_batch, **kw)
