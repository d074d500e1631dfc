"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import new_run_dir, remove_own_folders


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of the links ``a``, ``b``.

    In each round a node takes the smallest root among its own and its
    neighbours', and then the root of that one, so long chains shorten fast.
    A round is written to the shared folder and takes the place of the last.
    """
    spark = links.sparkSession
    written: list[str] = []

    def save(df: DataFrame) -> DataFrame:
        written.append(new_run_dir(spark, "linked-groups"))
        df.write.parquet(written[-1])
        return spark.read.schema(df.schema).parquet(written[-1])

    both = save(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    moved = True
    while moved:
        offered = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("offer"))
        better = roots.join(offered, F.col("node") == F.col("a")).select("node", "root", F.least("root", "offer").alias("next"))
        next_roots = roots.select(F.col("node").alias("next"), F.col("root").alias("jump"))
        new = save(better.join(next_roots, "next").select(
            "node", F.least("next", "jump").alias("root"), (F.least("next", "jump") < F.col("root")).alias("moved")))
        moved = not new.where("moved").isEmpty()
        remove_own_folders(spark, [written.pop(1)])
        roots = new.drop("moved")
    remove_own_folders(spark, [written.pop(0)])
    return roots
