"""Approximate answers with stated error bounds, for inputs too large to count exactly.

* :func:`heavy_hitters` - Spark's mergeable frequent-item sketches
  (``approx_top_k_accumulate`` and its companions).
* :func:`approx_distinct` - HyperLogLog++ (``approx_count_distinct``).
* :func:`approx_quantiles` - Spark's Greenwald-Khanna based
  ``percentile_approx``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Sketches left after the first merge; the last task never merges more.
MERGED_SKETCHES = 64


def heavy_hitters(items: DataFrame, cols: Sequence[str], phi: float, out: str = "n_est") -> DataFrame:
    """Items (one per row of ``items[cols]``) occurring at least ``phi`` of the time.

    Reports every item with count >= ``phi * N`` and none with count below
    ``phi * N / 2``; ``out`` is at most ``phi * N / 2`` above the exact count. Each
    task keeps one sketch of bounded size, and sketches merge in two steps. A
    sketch of ``m`` tracked items is at most ``3.5 / m`` of all rows off, hence
    ``7 / phi`` of them; Spark's limit of a million allows ``phi`` from 7e-6 on.
    """
    if not 0 < phi < 1:
        raise ValueError("phi must lie strictly between 0 and 1")
    cols = list(cols)
    tracked, most = math.ceil(7 / phi), math.ceil(2 / phi)
    single = len(cols) == 1
    item = F.col(cols[0]) if single else F.to_json(F.struct(*cols))  # sketches hold plain values only
    merged = (items.select(item.alias("item"))
              .groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGED_SKETCHES)).alias("part"))
              .agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n"))
              .groupBy(F.lit(0).alias("all"))  # a grouped merge: no row for an empty input
              .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {most})").alias("top"),
                   F.sum("n").alias("total")))
    found = merged.select("total", F.inline("top")).where(F.col("count") >= phi * F.col("total"))
    if single:
        return found.select(F.col("item").alias(cols[0]), F.col("count").alias(out))
    fields = F.from_json("item", items.select(*cols).schema)
    return found.select(fields.alias("item"), F.col("count").alias(out)).select("item.*", out)


def approx_distinct(values: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row ``n`` with the HyperLogLog++ estimate of distinct ``col`` values.

    ``rsd`` is the relative standard deviation; the default 0.5% keeps the
    estimate within 2% of the truth with probability far above 95%.
    """
    return values.agg(F.approx_count_distinct(col, rsd).cast("double").alias("n"))


def approx_quantiles(values: DataFrame, col: str, probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """``(q, value)`` per probability; rank error at most ``n / accuracy``."""
    qs = [float(q) for q in probabilities]
    arr = values.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return arr.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("value"))))
