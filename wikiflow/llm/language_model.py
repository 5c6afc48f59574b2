"""An interpolated modified Kneser-Ney n-gram model: counted in Spark, kept as sorted hash arrays, scored from mapped files.

Spark groups the n-grams of the training texts by their context, the words
before the last. Every task writes the n-grams of its contexts as sorted tables
of hashes and counts, so the model's size is bounded by no machine's memory.
Shorter n-grams count the different words before them, down to single words.
Workers map the files and look scores up by binary search; the pages are shared
between the workers of a machine and read only as needed.

Most n-grams of a corpus occur once, so counting them all together takes many
times the room of the texts. They are therefore counted in :data:`SLICES`, by
the word before the last, which an n-gram shares with its context and with all
shorter n-grams of two words or more that end it. Only the finished tables of a
slice stay, at about six bytes an entry.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs as stores
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.llm.text_batches import Words, mix, runs, whole_groups, words
from wikiflow.plans.storage import shuffles_dropped
from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table

#: Hashes that stand for the begin and the end of a text.
START, STOP = np.uint64(1), np.uint64(2)
#: Words of the longest n-grams: each word is judged by the two before it.
ORDER = 3
#: Shares of the n-grams that are counted one after the other; each reads the texts again.
SLICES = 8
#: Text bytes whose n-grams one task holds together, and the fewest parts of a slice.
PART_BYTES, LEAST_PARTS = 1 << 25, 8
#: Entries of a table that share their leading bits, on average at most. Those bits are not stored, the next 40 are.
BUCKET = 16
#: Tokens whose n-grams a task counts together before it hands them on.
HELD_TOKENS = 1 << 22


class Discounts(NamedTuple):
    """What modified Kneser-Ney takes from counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n1: float, n2: float, n3: float, n4: float) -> Discounts:
        """From how many entries have a count of 1, 2, 3 and 4; the usual 0.5, 1 and 1.5 where those are too few."""
        if not (n1 and n2 and n3 and n4):
            return cls(0.5, 1.0, 1.5)
        y = n1 / (n1 + 2 * n2)
        own = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        return cls(*(d if 0 < d < k else k / 2 for k, d in enumerate(own, 1)))

    def after(self, counts: np.ndarray) -> np.ndarray:
        """Counts less their discount; 0 stays 0."""
        return counts - np.array([0, *self])[np.minimum(counts, 3)]


def _grams(w: Words, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The tokens of every n-gram, one array for each place in it, and where each text begins.

    Every word and the :data:`STOP` of a text end one n-gram; before a text stands only :data:`START`.
    """
    begins = w.first + np.arange(len(w.first))
    grams = [np.insert(w.hashes, w.first[1:], STOP)]
    while len(grams) < order:
        before = np.roll(grams[0], 1)
        before[begins[:-1]] = START
        grams.insert(0, before)
    return grams, begins


def _key(tokens: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of tokens; a single token is its own."""
    key = tokens[0]
    for token in tokens[1:]:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + token)
    return key


def _schema(order: int) -> str:
    """Rows that each hold many n-grams of one part, so that Spark moves them together.

    The tokens ``t0``, ``t1`` and so on, ``n`` and ``occurs`` are arrays of
    64-bit integers. Rows with ``totals`` have a ``part`` below 0 and no n-grams.
    """
    return f"part int, {', '.join(f't{k} binary' for k in range(order))}, n binary, occurs binary, totals array<long>"


def _pack(part: np.ndarray, tokens: list[np.ndarray], n: np.ndarray, occurs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`_schema`, each with at most 100,000 n-grams."""
    names = ["part", *(f"t{k}" for k in range(len(tokens))), "n", "occurs", "totals"]
    for to, at in _by_part(part):
        for lo in range(0, len(at), 100_000):
            some = at[lo:lo + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([to], pa.int32()), *(pa.array([x[some].tobytes()], pa.binary()) for x in (*tokens, n, occurs)), pa.nulls(1, pa.list_(pa.int64()))], names)


def _unpack(rows: pa.Table, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The tokens, ``n`` and ``occurs`` of all n-grams in ``rows``."""
    read = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    return [read(f"t{k}", np.uint64) for k in range(order)], read("n", np.int64), read("occurs", np.int64)


def _slice(word: np.ndarray) -> np.ndarray:
    return word >> np.uint64(32) & np.uint64(SLICES - 1)


def _part(context: list[np.ndarray], parts: int) -> np.ndarray:
    """The part that holds the n-grams after ``context``, given the parts of each slice."""
    return (_slice(context[-1]) * np.uint64(parts) + _key(context) % np.uint64(parts)).astype(np.int32)


def count_grams(texts: DataFrame, order: int, parts: int, number: int) -> DataFrame:
    """The n-grams of ``order`` tokens in slice ``number``, packed by part, with how often they occur in some of ``text``."""
    bits = np.uint64(64 // order)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0

        def close() -> Iterator[pa.RecordBatch]:
            grams = [np.concatenate(x) for x in zip(*held)]
            # equal n-grams side by side (but for rare ties), and equal middle tokens too, which then compress well
            rank = np.zeros(len(grams[0]), np.uint64)
            for token in (grams[-2], *grams[:-2], grams[-1]):
                rank = rank << bits | token >> (np.uint64(64) - bits)
            by_rank = np.argsort(rank)
            grams = [token[by_rank] for token in grams]
            new = np.flatnonzero(np.concatenate([[True], np.any([token[1:] != token[:-1] for token in grams], axis=0)]))
            n = np.diff(np.append(new, len(by_rank)))
            grams = [token[new] for token in grams]
            yield from _pack(_part(grams[:-1], parts), grams, n, n)

        for batch in batches:
            for _, _, w in words(batch["text"]):
                grams = _grams(w, order)[0]
                mine = np.flatnonzero(_slice(grams[-2]) == number)
                if len(mine):
                    held.append([token[mine] for token in grams])
                    tokens += len(mine)
                if tokens >= HELD_TOKENS:
                    yield from close()
                    held, tokens = [], 0
        if held:
            yield from close()

    return texts.select("text").mapInArrow(count, _schema(order))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ``keys`` in order, the sorting order of all, and where in it each key begins."""
    by_key = np.argsort(keys)
    keys = keys[by_key]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], by_key, first


def _save(folder: str, name: str, keys: np.ndarray, *values: np.ndarray) -> None:
    """Write a table of sorted, different ``keys`` and their ``values``; a repeated task writes the same bytes under the same name.

    Keys are found by their leading bits, which are not stored. Rows of values
    repeat a lot, so each is stored once and numbered.
    """
    values = [np.asarray(v).astype(np.int64) for v in values]
    rows, code = np.unique(_key([v.view(np.uint64) for v in values]), return_inverse=True)
    one = np.zeros(len(rows), np.int64)
    one[code] = np.arange(len(code))
    code = code.astype(np.min_scalar_type(len(rows)))
    bits = max(1, (len(keys) // BUCKET).bit_length())
    starts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    store, base = stores.FileSystem.from_uri(folder)
    store.create_dir(base)
    partial = f"{base}/{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(partial) as out:
        for array in (np.array([len(keys), bits, len(one), len(values), code.itemsize]), np.array([v[one] for v in values]).T,
                      starts.astype(np.uint32), *_rest(keys, bits)[:1], code, *_rest(keys, bits)[1:]):
            out.write(pa.py_buffer(np.ascontiguousarray(array)))
    store.move(partial, f"{base}/{name}")


def _rest(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """What is stored of ``keys`` whose first ``bits`` are known: the next 32 and the 8 after them."""
    rest = keys << np.uint64(bits)
    return (rest >> np.uint64(32)).astype(np.uint32), (rest >> np.uint64(24)).astype(np.uint8)


class _Table:
    """A table written by :func:`_save`, read where it lies."""

    def __init__(self, data: pa.Buffer):
        size, self._bits, rows, columns, width = np.frombuffer(data, np.int64, 5).tolist()
        at = 40
        self._values = np.frombuffer(data, np.int64, rows * columns, at).reshape(rows, columns)
        at += 8 * rows * columns
        self._starts = np.frombuffer(data, np.uint32, (1 << self._bits) + 1, at)
        at += 4 * len(self._starts)
        self._keys = np.frombuffer(data, np.uint32, size, at)
        at += 4 * size
        self._codes = np.frombuffer(data, f"u{width}", size, at)
        self._tails = np.frombuffer(data, np.uint8, size, at + width * size)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``wanted`` are there, and the values of those."""
        bucket, (key, tail) = (wanted >> np.uint64(64 - self._bits)).astype(np.int64), _rest(wanted, self._bits)
        at, end = self._starts[bucket].astype(np.int64), self._starts[bucket + 1].astype(np.int64)
        for k in reversed(range(int((end - at).max(initial=0)).bit_length())):
            probe = at + ((1 << k) - 1)
            at += ((probe < end) & (self._keys.take(probe, mode="clip") < key)).astype(np.int64) << k
        same = lambda: (at < end) & (self._keys.take(at, mode="clip") == key)
        there = same()
        while np.any(before := there & (self._tails.take(at, mode="clip") < tail)):
            at += before
            there = same()
        there &= self._tails.take(at, mode="clip") == tail
        return there, self._values[self._codes[at[there]]]


class _Files:
    """Maps the tables of a model; those of a remote store are first copied to an unnamed local file."""

    def __init__(self, folder: str):
        self._store, self._base = stores.FileSystem.from_uri(folder)
        self._open: dict[str, _Table | None] = {}

    def __call__(self, name: str) -> _Table | None:
        """The table ``name``, or nothing if no n-gram fell into it."""
        if name not in self._open:
            path = f"{self._base}/{name}"
            if self._store.get_file_info(path).type == stores.FileType.NotFound:
                self._open[name] = None
            elif isinstance(self._store, stores.LocalFileSystem):
                with pa.memory_map(path) as file:  # the map outlives the open file
                    self._open[name] = _Table(file.read_buffer())
            else:
                with tempfile.NamedTemporaryFile() as local, self._store.open_input_stream(path) as remote:
                    while block := remote.read(1 << 24):
                        local.write(block)
                    local.flush()
                    with pa.memory_map(local.name) as file:
                        self._open[name] = _Table(file.read_buffer())
        return self._open[name]


@lru_cache(maxsize=1)
def _files(folder: str) -> _Files:
    return _Files(folder)


class Model(NamedTuple):
    """Where a model's files are, and the numbers that hold for all of them."""

    folder: str
    parts: int  # of each slice
    tokens: int  # training tokens, text ends included
    distinct: int  # distinct ones
    pairs: int  # distinct pairs
    discounts: list[Discounts]  # of single words, pairs, and so on
    unseen: float  # share of the word distribution left to all words alike


def _write_grams(grams: DataFrame, folder: str, order: int, parts: int) -> DataFrame:
    """Add up the counted n-grams of ``order`` tokens and write them to ``folder``.

    Returns what the next shorter ones are made of: the tokens after the first,
    the different first tokens seen in one part, and how often the rest occurs
    after them. Rows with ``totals`` hold the numbers of :func:`_totals`.
    """
    columns = ["part", *(f"t{k}" for k in range(order - 1)), "n", "occurs", "totals"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            for lo, hi in runs(table["part"].to_numpy()):
                part = table["part"][lo].as_py()
                if part < 0:
                    yield from table.slice(lo, hi - lo).select(columns).to_batches()
                    continue
                tokens, n, occurs = _unpack(table.slice(lo, hi - lo), order)
                keys, by_key, first = _groups(_key(tokens))
                tokens = [token[by_key[first]] for token in tokens]
                n, occurs = np.add.reduceat(n[by_key], first), np.add.reduceat(occurs[by_key], first)
                _save(folder, f"{order}-{part}", keys, n)
                keys, by_key, first = _groups(_key(tokens[:-1]))
                _save(folder, f"{order}-{part}-context", keys, *(np.add.reduceat(x[by_key].astype(np.int64), first) for x in (n, n == 1, n == 2, n > 2)))
                _, by_key, first = _groups(_key(tokens[1:]))
                one, places, occurs = by_key[first], np.diff(np.append(first, len(by_key))), np.add.reduceat(occurs[by_key], first)
                by_first = np.argsort(tokens[1][one])  # equal tokens side by side compress well
                one, places, occurs = one[by_first], places[by_first], occurs[by_first]
                rest = [token[one] for token in tokens[1:]]
                yield from _pack(_part(rest[:-1], parts) if order > 2 else rest[0] % np.uint64(SLICES * parts), rest, places, occurs)
                totals = [int(n.sum()), len(n), *(int(np.count_nonzero(n == k)) for k in (1, 2, 3, 4))]
                yield pa.RecordBatch.from_arrays([pa.array([-order], pa.int32()), *(pa.array([b""], pa.binary()) for _ in columns[1:-1]), pa.array([totals], pa.list_(pa.int64()))], columns)

    # all n-grams of a part meet in one task, which adds up what several tasks counted
    return grams.repartition("part").sortWithinPartitions("part").mapInArrow(write, _schema(order - 1))


def _totals(found: DataFrame, order: int) -> list[list[int]]:
    """For n-grams of 2 to ``order`` tokens: the sum of their counts, how many there are, and how many have a count of 1, 2, 3 and 4."""
    sums = [F.sum(F.element_at("totals", k + 1)) for k in range(6)]
    known = {row[0]: list(row[1:]) for row in found.where("part < 0").groupBy("part").agg(*sums).collect()}
    return [known.get(-size, [0] * 6) for size in range(2, order + 1)]


def train(texts: DataFrame, folder: str, parts: int | None = None, order: int = ORDER) -> Model:
    """Count ``text`` of ``texts`` (null: empty) and write the model to ``folder``, which all executors see.

    ``order`` is the number of words in the longest n-grams, two at least. A
    slice is dealt over ``parts``, by default as many as the texts' size needs.
    ``texts`` is read once for each slice, so store it first if it is costly.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark = texts.sparkSession
    if parts is None:
        size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        parts = max(LEAST_PARTS, -(-size // (SLICES * PART_BYTES)))

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            for lo, hi in runs(table["part"].to_numpy()):
                (word,), n, occurs = _unpack(table.slice(lo, hi - lo), 1)
                word, by_word, first = _groups(word)
                n, occurs = np.add.reduceat(n[by_word], first), np.add.reduceat(occurs[by_word], first)
                _save(folder, f"1-{table['part'][lo].as_py()}", word, n, occurs)
                yield pa.RecordBatch.from_pydict({"totals": [[len(n), *(int(np.count_nonzero(n == k)) for k in (1, 2, 3, 4)), int(np.count_nonzero(n > 2))]]})

    with shuffles_dropped(spark):
        for number in range(SLICES):
            grams = count_grams(texts, order, parts, number)
            for size in range(order, 1, -1):
                grams = _write_grams(grams, folder, size, parts)
            grams.write.parquet(f"{folder}/_words/slice={number}")
        found = spark.read.parquet(f"{folder}/_words")
        totals = _totals(found, order)
        (found.where("part >= 0").select("part", "t0", "n", "occurs").repartition("part").sortWithinPartitions("part")
         .mapInArrow(write_words, "totals array<long>").write.parquet(f"{folder}/_totals"))
    distinct, n1, n2, n3, n4, more = spark.read.parquet(f"{folder}/_totals").agg(
        *(F.coalesce(F.sum(F.element_at("totals", k + 1)), F.lit(0)) for k in range(6))).first()
    own, tokens, pairs = Discounts.of(n1, n2, n3, n4), totals[-1][0], totals[0][1]
    unseen = (own.one * n1 + own.two * n2 + own.more * more) / pairs if pairs else 1.0
    return Model(folder, parts, tokens, distinct, pairs, [own, *(Discounts.of(*seen) for _, _, *seen in totals)], unseen)


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    part = part.astype(np.min_scalar_type(int(part.max(initial=0))))  # short numbers are sorted faster
    order = np.argsort(part, kind="stable")
    for lo, hi in runs(part[order]):
        yield int(part[order[lo]]), order[lo:hi]


def _probabilities(model: Model, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The model's probability of each n-gram's last token after the others, and how often that token occurs in training."""
    files = _files(model.folder)
    chance = np.full(len(grams[-1]), model.unseen / (model.distinct + 1))
    occurs = np.zeros(len(chance), np.int64)
    for part, at in _by_part(grams[-1] % np.uint64(SLICES * model.parts)):
        if table := files(f"1-{part}"):
            there, values = table.find(grams[-1][at])
            chance[at[there]] += model.discounts[0].after(values[:, 0]) / model.pairs
            occurs[at[there]] = values[:, 1]
    for size, discounts in enumerate(model.discounts[1:], 2):
        context, keys = _key(grams[-size:-1]), _key(grams[-size:])
        for part, at in _by_part(_part(grams[-size:-1], model.parts)):
            if not (table := files(f"{size}-{part}-context")):
                continue
            there, values = table.find(context[at])
            at = at[there]
            total, left = values[:, 0], values[:, 1:] @ np.array(discounts)
            there, values = files(f"{size}-{part}").find(keys[at])
            n = np.zeros(len(at), np.int64)
            n[there] = values[:, 0]
            chance[at] = (discounts.after(n) + left * chance[at]) / total
    return chance, occurs


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score ``text`` of ``docs`` (null: empty); returns the other columns and five of its own.

    ``n_tokens`` counts words and one end, ``n_known`` those seen in training;
    ``train_tokens``; ``base_score`` is the log10 probability by smoothed word
    frequencies, ``score`` the model's. Columns of these names are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in docs.columns if c != "text"]
    zero = [F.lit(0).cast(kind).alias(name) for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double"))]
    schema = docs.select(*others, *zero).schema
    smooth = model.tokens + 0.5 * (model.distinct + 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, w in words(batch["text"]):
                grams, begins = _grams(w, len(model.discounts))
                chance, occurs = _probabilities(model, grams)
                add = lambda x: np.add.reduceat(x, begins[:-1])
                rows = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in others), pa.array(np.diff(begins)), pa.array(add((occurs > 0).astype(np.int64))),
                     pa.array(np.full(hi - lo, model.tokens)), pa.array(add(np.log10((occurs + 0.5) / smooth))), pa.array(add(np.log10(chance)))],
                    schema.names)

    return docs.mapInArrow(look_up, schema)


def score_documents(spark: SparkSession, tables_dir: str, order: int = ORDER) -> DataFrame:
    """Score every document by a model of four fifths of them, dealt by checksum of the id; ``order`` as in :func:`train`."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    folder = scratch_path(spark, "language-model")
    if ":" not in folder:
        folder = f"file://{folder}"
    return score(docs, train(docs.where(~F.col("held_out")), folder, order=order))
