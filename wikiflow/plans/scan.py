"""Ordered scans (prefix sums, "next non-null") without one task per key.

A plain ``Window.partitionBy(key).orderBy(pos)`` puts every row of a key into
one task. A dump file of billions of chunks is such a key, so the scans here
are blocked: rows are windowed only inside blocks of ``block`` consecutive
positions, the per-block summaries (1/``block`` of the rows) are scanned the
same way one level up, and the results are joined back. With the default two
levels the final per-key window sees at most ``rows / block**2`` rows.

Positions must be integers ascending within a key; gaps are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024
LEVELS = 2


def levels_for(n_rows: int, block: int = BLOCK) -> int:
    """Fewest blocking levels so that no window holds more than ``block`` rows.

    ``n_rows`` is an upper bound on the rows of the largest key (the row
    count of the whole input will do).
    """
    levels = 0
    while n_rows > block ** (levels + 1):
        levels += 1
    return levels


def _block_of(pos: str, block: int) -> Column:
    return F.floor(F.col(pos) / F.lit(block)).cast("long")


def ordered_scan(df: DataFrame, keys: Sequence[str], pos: str,
                 totals: dict[str, str] | None = None, nexts: dict[str, str] | None = None,
                 block: int = BLOCK, levels: int = LEVELS) -> DataFrame:
    """Add running totals and "next non-null" values in one blocked pass.

    ``totals`` maps a value column to an output column holding the sum of the
    value over earlier rows of the same key (exclusive, so the first row gets
    0). ``nexts`` maps a column to an output holding its value in the nearest
    later row where it is not null. All outputs share the same windows, block
    summaries and joins.
    """
    keys, totals, nexts = list(keys), dict(totals or {}), dict(nexts or {})
    if levels <= 0:
        before = (Window.partitionBy(*keys).orderBy(pos)
                  .rowsBetween(Window.unboundedPreceding, -1))
        after = Window.partitionBy(*keys).orderBy(pos).rowsBetween(1, Window.unboundedFollowing)
        out = df
        for value, name in totals.items():
            out = out.withColumn(name, F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long"))
        for value, name in nexts.items():
            out = out.withColumn(name, F.first(value, ignorenulls=True).over(after))
        return out
    blk = f"_blk{levels}"
    d = df.withColumn(blk, _block_of(pos, block))
    before = (Window.partitionBy(*keys, blk).orderBy(pos)
              .rowsBetween(Window.unboundedPreceding, -1))
    after = Window.partitionBy(*keys, blk).orderBy(pos).rowsBetween(1, Window.unboundedFollowing)
    inner, summary, upper_t, upper_n = {}, [], {}, {}
    for k, (value, name) in enumerate(totals.items()):
        inner[name] = f"_in{levels}_{k}"
        d = d.withColumn(inner[name], F.coalesce(F.sum(value).over(before), F.lit(0)))
        summary.append(F.sum(value).alias(f"_tot{levels}_{k}"))
        upper_t[f"_tot{levels}_{k}"] = f"_bef{levels}_{k}"
    for k, (value, name) in enumerate(nexts.items()):
        inner[name] = f"_nx{levels}_{k}"
        d = d.withColumn(inner[name], F.first(value, ignorenulls=True).over(after))
        # first non-null value of the block (null when the block has none)
        summary.append(F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(pos)))
                       .alias(f"_first{levels}_{k}"))
        upper_n[f"_first{levels}_{k}"] = f"_aft{levels}_{k}"
    blocks = ordered_scan(d.groupBy(*keys, blk).agg(*summary), keys, blk,
                          upper_t, upper_n, block, levels - 1)
    carried = list(upper_t.values()) + list(upper_n.values())
    out = d.join(blocks.select(*keys, blk, *carried), [*keys, blk])
    for k, name in enumerate(totals.values()):
        out = out.withColumn(name, (F.col(inner[name]) + F.col(f"_bef{levels}_{k}")).cast("long"))
    for k, name in enumerate(nexts.values()):
        out = out.withColumn(name, F.coalesce(F.col(inner[name]), F.col(f"_aft{levels}_{k}")))
    return out.drop(blk, *inner.values(), *carried)


def running_total(df: DataFrame, keys: Sequence[str], pos: str, value: str, out: str,
                  block: int = BLOCK, levels: int = LEVELS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows (by ``pos``) of the same key.

    The sum is exclusive, so the first row of a key gets 0.
    """
    return ordered_scan(df, keys, pos, totals={value: out}, block=block, levels=levels)


def next_non_null(df: DataFrame, keys: Sequence[str], pos: str, value: str, out: str,
                  block: int = BLOCK, levels: int = LEVELS) -> DataFrame:
    """Add ``out``: ``value`` of the nearest later row (by ``pos``) where it is not null."""
    return ordered_scan(df, keys, pos, nexts={value: out}, block=block, levels=levels)
