"""Distributed 1-based ranking over a total order.

A window ``row_number()`` without ``partitionBy`` pulls every row into one
task. Here the rows are range-partitioned on the sort key instead, each range
is numbered locally, and a per-range offset (one row per range, so its size is
bounded by the number of partitions) is added. The range split is pinned by a
reliable checkpoint so the counting pass and the numbering pass see the same
ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomwise.session import checkpoint_dir


def _sort_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order`` (which must be total)."""
    keys = [_sort_col(c) for c in order]
    checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*keys)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*keys))
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_offset"))
