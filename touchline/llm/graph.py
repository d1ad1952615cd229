"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """(id, root) for every end of ``links`` (a, b): the smallest id that it can be reached from.

    In each round every end joins the one of lowest hash among its neighbours and itself.
    Only links between different groups are left for the next round, so a large group of
    links is gone after a round or two, and a long chain shortens by about half each time.
    Rounds are written below ``folder``, which keeps plans short and survives lost executors.
    """
    spark = links.sparkSession

    def stage(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    roots = stage(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id")), "roots-0")
    ordered = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = stage(links.where("a != b").select(*ordered).distinct(), "links-0")
    step = 0
    while not links.isEmpty():
        step += 1
        seen = F.array(*(F.struct(F.col(end).alias("id"), F.col(other).alias("other")) for end in "ab" for other in "ab"))
        lowest = F.min_by("other", F.struct(F.xxhash64("other"), "other")).alias("into")
        joined = stage(links.select(F.inline(seen)).groupBy("id").agg(lowest), f"joined-{step}")
        between = links.join(joined.toDF("a", "into_a"), "a").join(joined.toDF("b", "into_b"), "b").select(
            F.col("into_a").alias("a"), F.col("into_b").alias("b"))
        links = stage(between.where("a != b").select(*ordered).distinct(), f"links-{step}")
        moved = roots.join(joined.toDF("root", "into"), "root", "left")
        roots = stage(moved.select("id", F.coalesce("into", "root").alias("root")), f"roots-{step}")
    first = roots.groupBy("root").agg(F.min("id").alias("first"))
    return stage(roots.join(first, "root").select("id", F.col("first").alias("root")), "roots")
