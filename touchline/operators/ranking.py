"""Ranking helpers that stay distributed.

A window ordered over a whole table runs in one task. These helpers number
rows across all partitions instead: sort by range (one shuffle), write the
sorted rows to the checkpoint folder so both uses below see the same
partitions, count rows per partition (one row per partition), and add each
partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order) without a single-task window."""
    return row_number_within(df, [], order, name)


def row_number_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` inside each ``group`` (all rows when ``group`` is empty).

    Rows are range-partitioned on (group, order), so one large group spreads
    over many partitions instead of landing in one task. Each partition numbers
    its own rows; a group's offset in a partition is the count of its rows in
    earlier partitions, taken from a table of one row per (partition, group).
    """
    keys = [F.col(g) for g in group]
    sorted_df = df.orderBy(*keys, *order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    local = sorted_df.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part", *group).orderBy(*order))
    )
    sizes = sorted_df.groupBy("__part", *group).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", *group, F.sum("__n").over(earlier).alias("__offset"))
    if group:
        # One row per (partition, group): Spark decides from its size whether to broadcast it.
        numbered = local.alias("l").join(
            offsets.alias("o"),
            [F.col("l.__part") == F.col("o.__part")] + [F.col(f"l.{g}").eqNullSafe(F.col(f"o.{g}")) for g in group],
            "left",
        ).select("l.*", F.col("o.__offset").alias("__offset"))
    else:
        # One row per partition: bounded by the partition count, so it is safe to broadcast.
        numbered = local.join(F.broadcast(offsets), "__part", "left")
    return numbered.withColumn(
        name, F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")
    ).drop("__part", "__local", "__offset")


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank; a top-k per task, then one small sort."""
    if n <= 0:
        return df.limit(0).withColumn(name, F.lit(None).cast("int"))
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
