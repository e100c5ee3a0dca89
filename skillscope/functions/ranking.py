"""Ranking helpers: per-group top-k and a distributed global row number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.session import written


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. within each group by ``order_by`` and keep the first ``k``.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group is cut down on the map side.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def global_row_number(df: DataFrame, order_by: list[str], rank_col: str = "position") -> DataFrame:
    """Number all rows 1..n in ascending ``order_by`` without a single-partition window.

    Rows are range-partitioned and sorted within their partition, so
    ``monotonically_increasing_id`` counts them in order inside each partition.
    A partition's offset is the running total of the sizes of the partitions
    before it; that table has one row per partition and is broadcast. The rows
    are written once with their place, because a second range partitioning of the same rows
    may draw other boundaries.
    """
    ranged = (df.repartitionByRange(*order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranged = written(ranged, "ranked")
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_pid", "_local", "_offset"))
