"""Global positions (1, 2, 3, ...) in a sort order without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-partitioned and sorted by Spark's distributed sort, each
row takes its index inside its partition, the per-partition row counts (one
row per partition) are summed in order, and that offset is added back.

The sorted rows are checkpointed to the shared checkpoint folder first, so
the counts and the rows come from the same run of the sort even if an
executor is lost and the sort's sampling would run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikiflow.session import checkpoint_dir

_ID_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add ``out``: each row's 1-based position in ``order`` (ties broken arbitrarily)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ID_BITS)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a window over it is small by construction
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + local + 1).cast("long"))
            .drop("_pid", "_mid", "_off"))
