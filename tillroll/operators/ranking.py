"""Positions in a total order and exact medians, without single-task windows.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task. ``with_positions`` instead range-partitions the rows, numbers them
inside each partition and adds the row counts of all earlier partitions,
which is one small table with one row per partition. Spark samples the rows
anew to find the ranges each time it partitions, so the partitioned rows are
kept in a reliable checkpoint, and both the rows and the counts come from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.session import checkpoint_root


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   total_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in ``order``.

    ``order`` must be a total order (end it with a unique column). With
    ``total_name`` the row count of the whole frame is added as well.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    checkpoint_root(df.sparkSession)
    tagged = (ranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(every), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, F.col("_offset") + F.col("_local") + 1)
    if total_name:
        out = out.withColumn(total_name, F.col("_total"))
    return out.drop("_part", "_local", "_offset", "_total")


def lower_median(df: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact lower median of an integer-valued column per group.

    For n sorted values it returns value number ``(n + 1) // 2``. The rows are
    first reduced to counts per distinct value (a partial aggregation), so a
    group's work is bounded by its number of distinct values, not its rows.
    """
    groups = list(groups)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n")))
    by_group = Window.partitionBy(*groups)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (hist.withColumn("_cum", F.sum("_n").over(running))
              .withColumn("_total", F.sum("_n").over(by_group)))
    picked = ranked.where(F.col("_cum") >= F.floor((F.col("_total") + 1) / 2))
    return picked.groupBy(*groups).agg(F.min(value).alias(name))
