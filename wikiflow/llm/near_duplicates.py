"""Near-duplicate documents by a chosen-path similarity join.

Each document's shingle set has a MinHash signature. A tree starts with all
documents in its root. Every node picks one of the signature's places, now
and then two, and sends a document to the child named by its minwise shingle
there; the number of places is such that documents of the wanted similarity
share one child or more on average. Small nodes are compared exhaustively,
large ones branch on. Independent trees repeat this until hardly any similar
pair can have been parted in all of them.

Signatures only propose groups. Within each group the full shingle sets decide
which documents are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.llm.components import connected_components, in_blocks, local_roots
from wikiflow.llm.text_batches import mix, runs, shingles, whole_groups, words
from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table

#: Places of a signature.
PLACES = 64
#: Independent trees. One parts a pair at the wanted similarity with a chance of about 0.3, all with about 1e-5.
TREES = 10
#: Documents of a node or group that are compared in one task.
NODE = 2048
#: Levels after which a node that is still large is compared block by block.
LEVELS = 6
#: Rows up to which a list of document ids is sent to every executor (about 16 bytes each).
MOST_BROADCAST = 1_000_000
_SEEDS = mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def minhash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Signatures, one row of :data:`PLACES` numbers per non-empty set beginning at ``first``."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), PLACES), np.uint32)
    for k in range(PLACES):
        mixed = short * _SEEDS[2 * k]
        mixed ^= mixed >> np.uint32(15)
        mixed *= _SEEDS[2 * k + 1]
        out[:, k] = np.minimum.reduceat(mixed, first)
    return out


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, and ``digest`` and ``signature`` of the shingle set (null where it is empty)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, w in words(batch["text"]):
                hashes, first = shingles(w, size)
                full = np.flatnonzero(np.diff(first))
                signed = minhash(hashes, first[full]) if len(full) else ()
                sizes, digests, marks = np.zeros(hi - lo, np.int64), [None] * (hi - lo), [None] * (hi - lo)
                for i, signature in zip(full.tolist(), signed):
                    distinct = np.unique(hashes[first[i]:first[i + 1]])
                    sizes[i] = len(distinct)
                    digests[i] = hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()
                    marks[i] = signature.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(lo, hi - lo), pa.array(sizes), pa.array(digests, pa.binary()), pa.array(marks, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, signature binary")


def _children(nodes: np.ndarray, marks: np.ndarray, rows: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The children of ``nodes`` for the signatures ``marks[rows]``, and the row of each."""
    drawn = mix(nodes)
    second = (drawn >> np.uint64(40)).astype(float) / 2**24 < 1 / similarity - 1
    places = [(drawn % np.uint64(PLACES)).astype(np.int64), (mix(drawn) % np.uint64(PLACES)).astype(np.int64)]
    step = lambda at, keep: mix(nodes[keep] * np.uint64(31) + (at[keep].astype(np.uint64) << np.uint64(32)) + marks[rows[keep], at[keep]])
    every = np.ones(len(nodes), bool)
    return np.concatenate([step(places[0], every), step(places[1], second)]), np.concatenate([rows, rows[second]])


def branch(rows: DataFrame, similarity: float, levels: int, trees: int = 0) -> DataFrame:
    """``node`` and ``id`` after ``levels`` more levels, from the roots of ``trees`` or else from the column ``node``."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 10_000):
                part = batch.slice(lo, 10_000)
                marks = _marks(part["signature"])
                at = np.tile(np.arange(len(marks)), trees or 1)
                nodes = (np.repeat(np.arange(1, trees + 1, dtype=np.uint64), len(marks)) if trees
                         else part["node"].to_numpy().view(np.uint64))
                for _ in range(levels):
                    nodes, at = _children(nodes, marks, at, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), part["id"].take(pa.array(at))], ["node", "id"])

    return rows.mapInArrow(descend, "node long, id long").distinct()


def _marks(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, PLACES)


def _propose(rows: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that hold together what looks similar in each task, by signatures, with room for their error."""
    least = PLACES * (similarity - 4 * (similarity * (1 - similarity) / PLACES) ** 0.5)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            ids, marks, n = table["id"].to_numpy(), _marks(table["signature"]), table.num_rows
            ends = np.repeat(*np.array([(hi, hi - lo) for lo, hi in runs(table["task"].to_numpy())]).T)
            root, left, gap = np.arange(n), np.arange(n), 1
            while len(left := left[left + gap < ends[left]]):  # each row with the one ``gap`` rows on
                for lo in range(0, len(left), 20_000):
                    a = left[lo:lo + 20_000]
                    a = a[root[a] != root[a + gap]]
                    a = a[np.count_nonzero(marks[a] == marks[a + gap], axis=1) >= least]
                    if len(a):
                        root = local_roots(n, np.concatenate([np.arange(n), a]), np.concatenate([root, a + gap]))
                gap += 1
            linked = root != np.arange(n)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    return (rows.select("task", "id", "signature").repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "a long, b long"))


def candidate_groups(classes: DataFrame, similarity: float, trees: int = TREES) -> DataFrame:
    """``id`` and ``component`` of the rows of ``classes`` (``id``, ``signature``) that may be similar to another."""
    spark = classes.sparkSession
    path = scratch_path(spark, "chosen-paths")
    nodes, links = branch(classes, similarity, 2, trees), None
    for level in range(2, LEVELS + 1):
        nodes.write.parquet(f"{path}/nodes-{level}")
        nodes = spark.read.parquet(f"{path}/nodes-{level}")
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = nodes.join(sizes, "node").join(classes, "id")
        small = rows.where(F.col("n") <= NODE).withColumn("task", F.col("node"))
        _propose(small, similarity).write.mode("append").parquet(f"{path}/links")
        large = rows.where(F.col("n") > NODE)
        if sizes.where(F.col("n") > NODE).isEmpty():
            break
        if level == LEVELS:
            _propose(in_blocks(large, "node", "id", NODE // 2), similarity).write.mode("append").parquet(f"{path}/links")
        nodes = branch(large, similarity, 1)
    links = spark.read.parquet(f"{path}/links")
    return connected_components(links)


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``component`` and the sorted distinct shingle hashes of each text."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, w in words(batch["text"]):
                hashes, first = shingles(w, size)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                rows = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([rows["id"], rows["component"], pa.array(sets, pa.binary())], ["id", "component", "shingles"])

    return docs.select("id", "component", "text").mapInArrow(collect, "id long, component long, shingles binary")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two of ``sets`` share."""
    distinct, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[code] > 1
    column = (np.cumsum(count > 1) - 1)[code[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[shared][order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (lo, lo + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[a:b], column[a:b] - lo] = 1
        total += holds @ holds.T
    return total


def confirmed_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that hold together all documents linked by their full sets, within each ``component``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            for lo, hi in runs(table["task"].to_numpy()):
                part = table.slice(lo, hi - lo)
                ids = part["id"].to_numpy()
                own = [np.frombuffer(s, np.uint64) for s in part["shingles"].to_pylist()]
                both, size = common_shingles(own), np.array([len(s) for s in own])
                a, b = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size - both), 1))
                root = local_roots(len(ids), a, b)
                linked = root != np.arange(len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    return (in_blocks(sets, "component", "id", NODE // 2).select("task", "id", "shingles")
            .repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, trees: int = TREES) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` for every row. A text of
    fewer words is one shingle; null texts and texts without words are linked
    with nothing, and neither are rows without a ``doc_id``. Equal sets are
    compared once.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "signatures")
    signatures(docs, size).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = (signed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    classes.write.parquet(f"{path}-classes")
    classes = spark.read.parquet(f"{path}-classes")
    groups = candidate_groups(classes.select("id", "signature"), percent / 100, trees)
    groups = F.broadcast(groups) if groups.count() <= MOST_BROADCAST else groups
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(groups, "id")
    components = connected_components(confirmed_links(_shingle_sets(texts, size), percent))
    found = classes.select("digest", "id").join(components, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return signed.join(found, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=85)


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but for near copies: of each group of linked documents the one of smallest ``doc_id`` stays.

    Documents without words and rows without a ``doc_id`` all stay.
    """
    found = near_duplicates(docs, size, percent)
    path = scratch_path(docs.sparkSession, "near-copies")
    found.where(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct().write.parquet(path)
    copies = docs.sparkSession.read.parquet(path)
    copies = F.broadcast(copies) if copies.count() <= MOST_BROADCAST else copies
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")
