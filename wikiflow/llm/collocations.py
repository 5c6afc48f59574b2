"""Mine phrases whose words belong together, counting repeated text only once.

Texts are parsed into chunks whose borders the words themselves trigger, so
equal stretches of text give equal chunks wherever they stand. Neighbouring
chunks overlap by as many words as a phrase may reach beyond a border, and a
phrase counts only in the chunk that owns its first word. The distinct chunks
and how often each occurs are a dictionary of the corpus; phrases are counted
in the dictionary, weighted, and never in the texts.

A phrase is counted only if all its neighbouring words form frequent pairs, and
a pair only if both words are frequent. What is frequent is looked up in a bit
table of fixed size; a wrong hit there costs a row, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiflow.llm.text_batches import mix, runs, text_bytes, whole_groups, words
from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table

#: Words of the longest phrases.
LONGEST = 5
#: Occurrences from which a phrase is a candidate.
LEAST = 100
#: Phrases reported for each language.
TOP = 2000
#: About one word pair in this many begins a chunk.
CHUNK_WORDS = 16
#: Words whose phrases a task counts together before it hands them on.
HELD_WORDS = 1 << 21
#: Bytes of the table of frequent words or pairs that every worker gets.
TABLE_BYTES = 1 << 24
#: Slices of a language that are ranked on their own first.
SLICES = 64
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Words of consecutive texts, written with one space, or a line feed between pieces, before each."""

    hashes: np.ndarray
    joined: np.ndarray  # whether a word continues the piece of the word before it
    text: np.ndarray  # the text that each word is in
    data: np.ndarray
    at: np.ndarray  # where each word begins in ``data``, and the end
    first: np.ndarray  # the first word of each text, and the end


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, Pieces]]:
    """``(lo, hi, words of texts[lo:hi])``; ``.,;:!?`` and line ends part pieces, spaces and tabs part words."""
    raw, offsets = text_bytes(texts)
    folded = np.ascontiguousarray(_FOLD[raw])
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(folded))
    for lo, hi, w in words(texts):
        breaks = np.concatenate([[0], np.cumsum(folded[offsets[lo]:offsets[hi]] == 10)])
        joined = np.zeros(len(w.starts), bool)
        joined[1:] = breaks[w.starts[1:]] == breaks[w.ends[:-1]]
        begins = w.first[:-1][np.diff(w.first) > 0]
        joined[begins] = False
        size = w.ends - w.starts + 1
        at = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(w.starts - 1 - at[:-1], size) + np.arange(at[-1])
        data = w.data[np.maximum(source, 0)]
        data[at[:-1]] = np.where(joined, 32, 10)
        yield lo, hi, Pieces(w.hashes, joined, np.repeat(np.arange(hi - lo), np.diff(w.first)), data, at, w.first)


def _cut(p: Pieces, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The text of words ``begin`` up to ``end``, for each pair of places; it may overlap."""
    low, size = p.at[begin] + 1, p.at[end] - p.at[begin] - 1
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = p.data[np.repeat(low - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data))


def chunk_dictionary(docs: DataFrame, longest: int = LONGEST, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``lang``, ``chunk``, ``own`` and ``times``: distinct chunks of ``text``, the words each owns, how often it occurs.

    A chunk begins at a text's first word and at every word that, with the next
    one, triggers a border. It ends ``longest - 1`` words after the next border,
    or where a piece ends before that, since no phrase crosses the end of a piece.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, p in _pieces(batch["text"]):
                n = len(p.hashes)
                if not n:
                    continue
                following = np.append(p.hashes[1:], np.uint64(0))
                border = mix(p.hashes * _STEP + following) % np.uint64(chunk_words) == 0
                border[p.first[:-1][np.diff(p.first) > 0]] = True
                begin = np.flatnonzero(border)
                own_end = np.append(begin[1:], n)
                # the words after a border that still continue the piece before it
                end, going = own_end.copy(), np.ones(len(begin), bool)
                for _ in range(longest - 1):
                    going &= (end < n) & np.append(p.joined, False)[end]
                    end += going
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].slice(lo, hi - lo).take(pa.array(p.text[begin])), _cut(p, begin, end).cast(pa.string()), pa.array((own_end - begin).astype(np.int32))],
                    ["lang", "chunk", "own"])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return (texts.mapInArrow(parse, "lang string, chunk string, own int")
            .groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times")))


def _keys(lang: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """``hashes`` made to differ by language, alike in every process."""
    coded = lang.dictionary_encode()
    names = [np.frombuffer(name.encode() + b"\x01", np.uint8).astype(np.uint64) for name in coded.dictionary.to_pylist()]
    own = np.array([(name * np.multiply.accumulate(np.full(len(name), _STEP))).sum() for name in names], np.uint64)
    return mix(hashes + own[coded.indices.to_numpy(zero_copy_only=False)])


def _sum(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and the sum of its ``n``."""
    by_key = np.argsort(keys)
    new = np.flatnonzero(np.append(True, keys[by_key][1:] != keys[by_key][:-1]))
    return by_key[new], np.add.reduceat(n[by_key], new)


def count_phrases(chunks: DataFrame, sizes: range, known: bytes | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of ``sizes`` words, from a dictionary of chunks.

    With ``known``, a table made by :func:`frequent_table`, only phrases all of
    whose words (for pairs) or pairs (for longer ones) are in it.
    """
    table = chunks.sparkSession.sparkContext.broadcast(known) if known else None
    parts = 1 if sizes[0] <= 2 else 2  # the words of what the table holds

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table.value, np.uint8) if table else None
        held, waiting = [], 0

        def close() -> Iterator[pa.RecordBatch]:
            lang, phrase = (pa.concat_arrays(x) for x in list(zip(*held))[:2])
            one, total = _sum(*(np.concatenate(x) for x in list(zip(*held))[2:]))
            for lo in range(0, len(one), 50_000):
                some = pa.array(one[lo:lo + 50_000])
                yield pa.RecordBatch.from_arrays([lang.take(some), phrase.take(some).cast(pa.string()), pa.array(total[lo:lo + 50_000])], ["lang", "phrase", "n"])

        for batch in batches:
            for lo, hi, p in _pieces(batch["chunk"]):
                lang = batch["lang"].slice(lo, hi - lo)
                times = batch["times"].slice(lo, hi - lo).to_numpy()
                own = p.first[:-1] + batch["own"].slice(lo, hi - lo).to_numpy()
                begins = np.arange(len(p.hashes))
                begins = begins[begins < own[p.text]]
                of_word = lang.take(pa.array(p.text))
                shifted = lambda values, k: np.append(values[k:], np.zeros(min(k, len(values)), values.dtype))
                fits, gram = np.ones(len(p.hashes), bool), p.hashes
                for size in range(1, sizes[-1] + 1):
                    if size > 1:
                        fits = fits & shifted(p.joined, size - 1)
                        gram = mix(gram * _STEP + shifted(p.hashes, size - 1))
                    if bits is not None and size == parts:
                        place = _keys(of_word, gram) % np.uint64(8 * len(bits))
                        common = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                        fits = fits & common
                    elif bits is not None and size > parts:
                        fits = fits & shifted(common, size - parts)
                    if size in sizes:
                        at = begins[fits[begins]]
                        if len(at):
                            keys = _keys(of_word.take(pa.array(at)), gram[at])
                            one, n = _sum(keys, times[p.text[at]])
                            held.append((of_word.take(pa.array(at[one])), _cut(p, at[one], at[one] + size), keys[one], n))
                            waiting += len(one)
                if waiting >= HELD_WORDS:
                    yield from close()
                    held, waiting = [], 0
        if held:
            yield from close()

    return (chunks.select("lang", "chunk", "own", "times").mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def frequent_table(phrases: DataFrame, size: int = TABLE_BYTES) -> bytes:
    """A bit for every one of ``phrases``, all of as many words, placed by its hash.

    The table has ``size`` bytes, a multiple of 4096, however many phrases there are.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, p in _pieces(batch["phrase"]):
                gram = p.hashes[p.first[:-1]]
                for k in range(1, int(np.diff(p.first).max())):
                    gram = mix(gram * _STEP + p.hashes[p.first[:-1] + k])
                bit = _keys(batch["lang"].slice(lo, hi - lo), gram) % np.uint64(8 * size)
                yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(15)).astype(np.int32)), pa.array((bit & np.uint64(32767)).astype(np.int32))], ["page", "bit"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "page"):
            page = table["page"].to_numpy()
            for lo, hi in runs(page):
                bits = np.zeros(32768, np.uint8)
                bits[table["bit"].slice(lo, hi - lo).to_numpy()] = 1
                yield pa.RecordBatch.from_pydict({"page": pa.array([page[lo]], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bits = phrases.select("lang", "phrase").mapInArrow(place, "page int, bit int").distinct()
    table = bytearray(size)
    for row in bits.repartition("page").sortWithinPartitions("page").mapInArrow(fill, "page int, bits binary").collect():
        table[row.page * 4096:row.page * 4096 + 4096] = row.bits
    return bytes(table)


def _part(words_of: Column, begin: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words_of, begin, size), " ")


def score_phrases(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Candidates with their weakest cut: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``counts`` has all frequent words and phrases, ``totals``
    the words of each language. Products are worked out in whole numbers of up to 38 digits.
    """
    size = F.size(F.split("phrase", " "))
    candidates = counts.where(size > 1).withColumnRenamed("n", "a")
    own = F.split("phrase", " ")
    cuts = (candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumn("left", _part(own, 1, F.col("k"))).withColumn("right", _part(own, F.col("k") + 1, size)))
    of = lambda part, n: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("product", exact("a") * exact("n") * F.lit(1000)).withColumn("expected", exact("l") * exact("r"))
              .withColumn("score", F.expr("product div expected")))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(weakest)
    # what lies inside a longer candidate and hardly ever stands alone says nothing of its own
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda at: _part(own, at, m))))
    covered = (candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    return (scored.join(covered, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < 100 * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def find_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each ``lang`` (null: ``und``) by how much more often their parts meet than chance has it.

    Words are lower-cased (A-Z). Null and empty texts have none; repeated rows
    count each time; further columns are ignored. Returns ``lang``, ``rank``,
    ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the two parts
    of its weakest cut), ``n`` (all words) and ``score``, 1000 times the ratio
    of ``a`` to what chance would give.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "collocations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    chunks = stored(chunk_dictionary(docs, longest), "chunks")
    single = stored(count_phrases(chunks, range(1, 2)), "words")
    totals = single.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = [single.where(F.col("n") >= least)]
    for k, sizes in enumerate((range(2, 3), range(3, longest + 1))):
        if sizes:
            counts.append(stored(count_phrases(chunks, sizes, frequent_table(counts[-1])).where(F.col("n") >= least), f"phrases{k}"))
    scored = score_phrases(reduce(DataFrame.unionByName, counts), totals)
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    piece = F.pmod(F.xxhash64("phrase"), F.lit(SLICES))
    return (scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", piece).orderBy(*best))).where(F.col("place") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of all documents, by language."""
    return find_collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
