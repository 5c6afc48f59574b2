"""Resharding: the flow is as cheap as the best of all plans, and every row lands in one slot."""

import itertools
import zlib
from collections import Counter

import numpy as np

from pyspark.sql import functions as F

from wikiflow.llm.resharding import cheapest_flow, plan_moves, reshard, reshard_documents


def test_flow_is_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(30):
        supply, cost = rng.integers(0, 4, 3), rng.integers(0, 9, (3, 3)).astype(float)
        room = rng.permutation([supply.sum() // 2, supply.sum() - supply.sum() // 2, 1])
        flow = cheapest_flow(supply, room, cost)
        assert (flow >= 0).all() and (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= room).all()
        units = [s for s, n in enumerate(supply) for _ in range(n)]
        best = min(sum(cost[s, t] for s, t in zip(units, ts)) for ts in itertools.product(range(3), repeat=len(units))
                   if all(ts.count(t) <= room[t] for t in range(3)))
        assert (flow * cost).sum() == best


def test_rows_stay_where_they_fit():
    assert plan_moves(np.array([5, 5, 5]), np.ones(3), 3).tolist() == np.diag([5, 5, 5]).tolist()
    assert plan_moves(np.array([9, 3]), np.ones(2), 3).tolist() == [[4, 1, 4], [0, 3, 0]]


def test_larger_shards_go_where_rows_can_stay():
    assert plan_moves(np.array([3, 4, 4]), np.ones(3), 3).tolist() == np.diag([3, 4, 4]).tolist()


def test_files_that_fit_are_not_rewritten(spark, tmp_path):
    # as many equal files as shards stay; the four rows of one file too many go to four shards
    for files, shards, rewritten in ((30, 30, 0), (30, 29, 4), (1, 1, 0)):
        source, out = f"{tmp_path}/{files}-{shards}", f"{tmp_path}/{files}-{shards}-out"
        spark.range(files * 4).repartitionByRange(files, "id").write.parquet(source)
        table = spark.read.parquet(source)
        got = reshard(table, shards, out, F.lit(8)).collect()
        assert sorted(r.id for r in got) == list(range(files * 4))
        assert len(set((r.shard, r.slot) for r in got)) == len(got)
        assert spark.read.schema("id long, shard int").parquet(f"{out}/shards").select("shard").distinct().count() == rewritten


def check(spark, path, rows, files):
    for part in range(files):
        own = rows[part::files] if part else rows[::files]
        spark.createDataFrame(own, "doc_id long, text string, shard string").coalesce(1).write.mode("append").parquet(f"{path}/documents.parquet")
    got = reshard_documents(spark, str(path)).collect()
    plain = lambda i, t: (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(plain(i, t) for i, t, _ in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    counts = [len(slots.get(k, ())) for k in range(24)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_every_row_has_one_slot(spark, tmp_path):
    # made up for the test: repeated and null rows, one very long text
    rows = [(i // 2, None if i % 50 == 0 else "é" * (i * 7 % 300), "x") for i in range(500)] + [(None, "a", None), (None, "a", None), (9, "b" * 500_000, "x")]
    check(spark, tmp_path / "many", rows, 3)
    check(spark, tmp_path / "one", rows[:7], 1)
    check(spark, tmp_path / "even", rows[:48], 24)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert reshard_documents(spark, str(tmp_path)).count() == 0
