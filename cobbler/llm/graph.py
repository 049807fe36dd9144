"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobbler.llm.scratch import Scratch


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node ``u`` the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def components(edges: DataFrame, a: str, b: str, scratch: Scratch) -> DataFrame:
    """The smallest reachable id, ``component_id``, of every ``node`` on a link.

    Alternates the large-star and small-star steps: nodes hang their larger (then
    their smaller) neighbours onto the smallest one until only stars are left.
    Each step is a join and an aggregate whose rows never exceed the links, so a
    node with very many links is split like any other join key. Links with a null
    end are left out. Node ids stay on the executors.
    """
    links = scratch.keep(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = scratch.keep(_smallest(both))
        large = scratch.keep(
            both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        least = scratch.keep(_smallest(large))
        links = scratch.keep(
            large.join(least, "u")
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component_id", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(roots)
