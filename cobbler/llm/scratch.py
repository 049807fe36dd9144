"""Intermediate tables of one run, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobbler.session import new_workspace


class Scratch:
    """A fresh folder under ``spark.checkpoint.dir`` for the tables of one run.

    A written table cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and it gives the planner real sizes and joins it can split.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_workspace(spark, label)
        self.count = 0

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        self.count += 1
        path = f"{self.root}/{self.count:03d}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, first: int, last: int) -> None:
        """Delete the tables from number ``first`` to ``last``, which nothing reads any more."""
        for number in range(first, last + 1):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{number:03d}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
