"""Exact range join of vectors: all pairs within an angle, by pivots and the triangle inequality.

Each vector belongs to the cell of its nearest pivot. Two linked vectors of
different cells are close to each other, so each lies near the other's cell:
by the triangle inequality each is no farther from the border between the two
cells than the range. Vectors are copied to the cells whose borders are that
near, and every cell then joins on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.llm.components import connected_components, in_blocks, local_roots
from wikiflow.llm.text_batches import runs, whole_groups
from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table

#: Vectors compared at once in a task; larger cells are joined block by block.
BLOCK = 2048
#: Pivots; they travel to every task. The fewer near pairs the bounds rule out, the fewer pivots pay:
#: in many dimensions most vectors lie near every border, and each pivot adds a copy of them.
PIVOTS = 4


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per distinct usable vector ``v`` and ``label``: its smallest ``id`` and the number of ``copies``."""
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("v") > 0)
              & F.forall("v", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
              & F.exists("v", lambda x: x != 0))
    return (vectors.where(usable).groupBy("label", "v")
            .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))


def _unit(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1, in double precision."""
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cells(rows: DataFrame, pivots: list[list[float]], reach: float) -> DataFrame:
    """Each vector in its own cell (``home``), and copied to all other cells that may hold a vector within ``reach``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["v"]).to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                own = [p for p in pivots if len(p) == length] or [[1.0] * length]
                p = _unit(pa.array(own))
                near = _unit(part["v"]) @ p.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * p @ p.T, 1e-12))
                to_border = (near[np.arange(len(near)), home][:, None] - near) / apart[home]
                row, cell = np.nonzero(to_border <= reach + 1e-9)
                labels = part["label"].to_pylist()
                keys = [f"{labels[r]}/{length}/{c}" for r, c in zip(row, cell)]
                taken = part.select(["id", "copies", "v"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(keys, pa.string()), pa.array(home[row] == cell)],
                                                 [*taken.schema.names, "cell", "home"])

    schema = rows.select("id", "copies", "v", F.lit("").alias("cell"), F.lit(True).alias("home")).schema
    return rows.mapInArrow(place, schema)


def links_in_cells(placed: DataFrame, least_cosine: float, block: int) -> DataFrame:
    """For each task and vector: ``id``, ``links`` to vectors at home in the cell, and a member ``root`` of its component there.

    A linked pair meets in the home cell of either one, so over all cells each
    vector meets each vector linked to it once.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            for lo, hi in runs(table["task"].to_numpy()):
                part = table.slice(lo, hi - lo).combine_chunks()
                ids, copies, blocks = (part[c].to_numpy() for c in ("id", "copies", "block"))
                v, home = _unit(part["v"].combine_chunks()), np.flatnonzero(part["home"].to_numpy())
                two, links, root = blocks.min() != blocks.max(), np.zeros(len(ids), np.int64), np.arange(len(ids))
                for at in range(0, len(ids), 512):
                    own = np.arange(at, min(at + 512, len(ids)))
                    close = (v[own] @ v[home].T >= least_cosine) & (own[:, None] != home)
                    if two:
                        close &= blocks[own, None] != blocks[home]
                    links[own] = close @ copies[home]
                    a, b = np.nonzero(close)
                    root = local_roots(len(ids), np.concatenate([np.arange(len(ids)), a + at]), np.concatenate([root, home[b]]))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[root])], ["id", "links", "root"])

    dealt = in_blocks(placed, "cell", "id", block).select("task", "block", "id", "copies", "home", "v")
    return (dealt.repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "id long, links long, root long"))


def similar_vectors(vectors: DataFrame, vector: str = "embedding", least_cosine: float = 0.93,
                    pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """Link all vectors of equal ``label`` whose cosine is at least ``least_cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` for every row.
    Vectors that are null, empty, zero or hold null or non-finite numbers, and
    rows without a label, link with nothing; neither do vectors of different
    lengths. Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", F.col(vector).alias("v"))
    path = scratch_path(spark, "vectors")
    distinct_vectors(rows).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    chosen = [list(r.v) for r in distinct.select("v").orderBy(F.xxhash64("v")).limit(pivots).collect()]
    reach = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    links_in_cells(cells(distinct, chosen, reach), least_cosine, block).write.parquet(f"{path}/links")
    found = spark.read.parquet(f"{path}/links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = distinct.join(counts, "id", "left").join(components, "id", "left")
    component = F.coalesce("component", "id", "vec_id")
    return rows.join(linked, ["label", "v"], "left").select(
        "vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all rows of ``embeddings``."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
