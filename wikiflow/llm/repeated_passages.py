"""Find and remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the text bytes. A chunk ends at a word whose hash is the
smallest among its neighbours, so the cuts depend only on the words around
them: text inserted before a passage does not move the cuts inside it.
Consecutive chunks are compared together, in stretches just long enough to
count as a passage, so short phrases that meet by chance are no repeat.
Stretches that stand in one earlier document in the same order join into one
passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiflow.llm.text_batches import Words, mix, words
from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table

#: Words on either side that a chunk's last word must undercut; chunks have about twice as many words.
REACH = 3
#: Words in matched chunks from which a passage counts. The cuts nearest to a
#: passage's two ends lie up to about 15 words inside it, so this finds
#: repeated passages of 50 words and more and none below 20.
MIN_WORDS = 20
#: Passages up to which the spans to cut are sent to every executor (about 40 bytes each).
MOST_BROADCAST = 1_000_000
_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_WINDOW = 16


def gear_hashes(w: Words) -> np.ndarray:
    """Gear hash of the last 16 bytes of text up to each word's end."""
    rolled = _GEAR[w.data]
    step = 1
    while step < _WINDOW:
        longer = rolled.copy()
        longer[step:] += rolled[:-step] << np.uint32(step)
        rolled, step = longer, 2 * step
    hashes = rolled[w.ends - 1]
    begins = np.repeat(w.offsets[:-1], np.diff(w.first))
    early = np.flatnonzero(w.ends - begins < _WINDOW)  # the window would reach into the text before
    at = w.ends[early, None] - 1 - np.arange(_WINDOW)
    parts = np.where(at >= begins[early, None], _GEAR[w.data[np.maximum(at, 0)]], 0).astype(np.uint32)
    hashes[early] = (parts << np.arange(_WINDOW, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)
    return hashes * np.uint32(0x9E3779B1)


def chunk_ends(w: Words, reach: int = REACH) -> np.ndarray:
    """Numbers of the words that end a chunk; a text's last word always does."""
    value, n = gear_hashes(w), len(w.hashes)
    text = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    least = np.ones(n, bool)
    for k in range(1, min(reach, n - 1) + 1):
        same = text[k:] == text[:-k]
        least[k:] &= ~same | (value[k:] < value[:-k])
        least[:-k] &= ~same | (value[:-k] <= value[k:])
    least[w.first[1:][np.diff(w.first) > 0] - 1] = True
    return np.flatnonzero(least)


def _stretches(size: np.ndarray, begins: np.ndarray, text: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk (exclusive) of the shortest stretches of ``min_words``, from every chunk onwards and backwards.

    With both directions, any longer run of chunks is covered to its two ends.
    """
    n = len(size)
    total = np.concatenate([[0], np.cumsum(size)])
    every = np.arange(n)
    stop = np.searchsorted(total, total[:-1] + min_words)
    onwards = stop <= begins[text + 1]
    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    backwards = start >= begins[text]
    both = np.unique(np.concatenate([every[onwards] * (n + 1) + stop[onwards], start[backwards] * (n + 1) + every[backwards] + 1]))
    return both // (n + 1), both % (n + 1)


def stretches(docs: DataFrame, min_words: int = MIN_WORDS, reach: int = REACH) -> DataFrame:
    """Stretches of chunks that have just ``min_words`` words or more.

    Returns ``doc_id``, ``digest``, number of the first word in the text
    (``place``) and of the last (exclusive, ``stop``), first and last byte (exclusive).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, w in words(batch["text"]):
                if not len(w.hashes):
                    continue
                last = chunk_ends(w, reach)
                first = np.concatenate([[0], last[:-1] + 1])
                size = last - first + 1
                inside = np.arange(len(w.hashes)) - np.repeat(first, size)
                chunk = mix(np.add.reduceat(mix(w.hashes + inside.astype(np.uint64)), first))
                text = np.searchsorted(w.first, first, side="right") - 1
                start, stop = _stretches(size, np.searchsorted(first, w.first), text, min_words)
                if not len(start):
                    continue
                digest = np.zeros(len(start), np.uint64)
                for k in range(int((stop - start).max())):
                    on = np.flatnonzero(start + k < stop)
                    digest[on] = mix(digest[on] + chunk[start[on] + k])
                text, a, b = text[start], first[start], last[stop - 1]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(lo, hi - lo).take(pa.array(text)), pa.array(digest.view(np.int64)),
                     pa.array((a - w.first[text]).astype(np.int32)), pa.array((b + 1 - w.first[text]).astype(np.int32)),
                     pa.array(w.starts[a] - w.offsets[text]), pa.array(w.ends[b] - w.offsets[text])],
                    ["doc_id", "digest", "place", "stop", "begin", "end"])

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
            .mapInArrow(cut, "doc_id long, digest long, place int, stop int, begin long, end long"))


def _with_run(spans: DataFrame, keys: list[str], begin: str, end: str) -> DataFrame:
    """Add ``_run``, equal for spans of the same ``keys`` that overlap or touch."""
    order = Window.partitionBy(*keys).orderBy(begin, end)
    apart = F.col(begin) > F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_apart"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, reach: int = REACH) -> DataFrame:
    """Passages of each document that a document of smaller ``doc_id`` also holds.

    Returns ``doc_id``, ``begin`` and ``end`` in UTF-8 bytes, ``n_words``, and
    ``kept_in``: an earlier document that holds the whole passage. Passages
    found in different documents may overlap. Letter case (A-Z) and the
    kind and amount of white space do not matter. Null and empty texts have no
    passages; rows without ``doc_id`` are ignored; rows that repeat an id count
    as one document, and repeats inside one document are left alone.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "stretches")
    stretches(docs, min_words, reach).write.parquet(path)
    stored = spark.read.parquet(path)
    first = (stored.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("_first"), F.max("doc_id").alias("_last"))
             .where("_first.doc_id < _last").select("digest", F.col("_first.doc_id").alias("kept_in"), F.col("_first.place").alias("_there")))
    repeated = stored.join(first, "digest").where("doc_id > kept_in").withColumn("_shift", F.col("place") - F.col("_there"))
    # stretches equally far from their places in the earlier document follow one another there too
    keys = ["doc_id", "kept_in", "_shift"]
    found = (_with_run(repeated, keys, "place", "stop").groupBy(*keys, "_run")
             .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), (F.max("stop") - F.min("place")).cast("long").alias("n_words"))
             .select("doc_id", "begin", "end", "n_words", "kept_in"))
    found.write.parquet(f"{path}-repeated")
    return spark.read.parquet(f"{path}-repeated")


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` cut out of ``text``; all rows and columns stay, and ``n_chars`` is kept true."""
    spans = (_with_run(passages, ["doc_id"], "begin", "end").groupBy("doc_id", "_run")
             .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
             .groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("_spans")))
    kept = F.expr("""
        array_join(transform(sequence(0, size(_spans)), i -> decode(substring(CAST(text AS BINARY),
            CAST(if(i = 0, 0, _spans[greatest(i - 1, 0)].end) AS INT) + 1,
            CAST(if(i = size(_spans), octet_length(text), _spans[least(i, size(_spans) - 1)].begin)
                 - if(i = 0, 0, _spans[greatest(i - 1, 0)].end) AS INT)), 'UTF-8')), '')""")
    if passages.count() <= MOST_BROADCAST:
        spans = F.broadcast(spans)
    columns = docs.columns
    out = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(columns)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages that ``documents`` repeat from one another."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
