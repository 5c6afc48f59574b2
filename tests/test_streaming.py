"""Streaming reports: restart without double counting, re-delivered dumps count once."""

from pyspark.sql import functions as F

from wikiflow.operators import pages as P
from wikiflow.streaming import reports


def _deliver(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_category_stream_restarts_and_skips_redelivered_dumps(spark, small_dir, tmp_path):
    chunks = spark.read.parquet(f"{small_dir}/dump_chunks.parquet").select("dump", "chunk_no", "text")
    incoming, state = str(tmp_path / "in"), str(tmp_path / "state")
    first, second = chunks.where(F.col("chunk_no") < 0), chunks
    _deliver(first, incoming, "d0")
    _deliver(second, incoming, "d1")
    got1 = {r.category: r.n for r in reports.category_counts(spark, f"{incoming}/*", state).collect()}
    expected = {r.category: r.n for r in
                P.category_counts(P.usable_pages(P.load_pages(chunks), ("revision",))).collect()}
    assert got1 == expected
    # a restart with nothing new changes nothing
    again = {r.category: r.n for r in reports.category_counts(spark, f"{incoming}/*", state).collect()}
    assert again == expected
    # the same dump delivered again under its name is skipped
    _deliver(chunks, incoming, "d2")
    later = {r.category: r.n for r in reports.category_counts(spark, f"{incoming}/*", state).collect()}
    assert later == expected


def test_counts_table_is_current_after_every_batch(spark, small_dir, tmp_path):
    import os
    lines = spark.read.parquet(f"{small_dir}/infobox_lines.parquet").select("line")
    incoming, state = str(tmp_path / "in"), str(tmp_path / "state")
    slot = F.abs(F.xxhash64("line")) % 3
    for i in range(3):
        _deliver(lines.where(slot == i), incoming, f"part{i}")
    final = {r.label: r.n for r in reports.infobox_census(spark, f"{incoming}/*", state).collect()}
    snaps = sorted(d for d in os.listdir(os.path.join(state, "counts")) if d.startswith("batch_id="))
    assert len(snaps) == 3
    totals = []
    for d in snaps:
        rows = {r.label: r.n for r in spark.read.parquet(os.path.join(state, "counts", d)).collect()}
        totals.append(rows.get("Total pages with Infobox", 0))
    assert totals == sorted(totals) and totals[-1] == lines.count()
    assert final["Total pages with Infobox"] == lines.count()


def test_many_small_dumps_share_a_batch(spark, small_dir, tmp_path):
    import os
    chunks = spark.read.parquet(f"{small_dir}/dump_chunks.parquet").select("dump", "chunk_no", "text")
    incoming, state = str(tmp_path / "in"), str(tmp_path / "state")
    _deliver(chunks, incoming, "d0")
    # made up for the test: a later version of the same dump, whose extra chunk must not join the first one
    page = "<page><title>Late</title><id>1</id><revision><category>late</category></revision></page>"
    _deliver(chunks.limit(1).select("dump", F.lit(10**6).cast("long").alias("chunk_no"), F.lit(page).alias("text")), incoming, "d1")
    _deliver(chunks.withColumn("dump", F.lit("other")), incoming, "d2")
    got = {r.category: r.n for r in reports.category_counts(spark, f"{incoming}/*", state).collect()}
    once = P.category_counts(P.usable_pages(P.load_pages(chunks), ("revision",))).collect()
    assert got == {r.category: 2 * r.n for r in once}
    assert [d for d in os.listdir(os.path.join(state, "counts")) if d.startswith("batch_id=")] == ["batch_id=0"]
