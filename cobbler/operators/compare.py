"""Comparing two tables as bags of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

RELATIVE = 1e-9
# Groups of rows that are compared by their fingerprints first.
GROUPS = 4096


def in_changed_groups(both: DataFrame, columns: list[str], rest: list[str]) -> DataFrame:
    """The rows of ``both`` in groups that aren't the same on both sides.

    Rows that agree in the columns ``rest`` share a group. A group is the same when its rows
    cancel out in number and in the sums of two 64-bit hashes over all their columns, so only a
    few numbers for each group are shuffled. The hashes see which columns are NULL.
    """
    nulls = [F.col(c).isNull() for c in columns]
    hashes = F.xxhash64(*columns, *nulls), F.xxhash64(*nulls, *reversed(columns))
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]  # their sums can't overflow
    grouped = both.withColumn("_group", F.pmod(F.xxhash64(*rest), F.lit(GROUPS)))
    sums = grouped.groupBy("_group").agg(F.sum("_side").alias("_0"), *[F.sum(F.col("_side") * h).alias(f"_{i}") for i, h in enumerate(halves, start=1)])
    changed = sums.filter(" or ".join(f"_{i} != 0" for i in range(5))).select("_group")
    return grouped.join(F.broadcast(changed), "_group", "left_semi").drop("_group")  # at most GROUPS rows


def changed_rows(first: DataFrame, second: DataFrame, relative: float = RELATIVE) -> DataFrame:
    """One row, ``changed_rows``: the rows found in one of the tables but not in the other.

    Repeated rows count each time, NULL equals NULL, and doubles are equal within a
    ``relative`` difference. Groups of rows with equal fingerprints are left out first, then
    rows that agree to the last bit cancel out in one aggregate over both tables. Only the
    others are put in order, within the rows that agree in all columns but the doubles, and
    compared in pairs.
    """
    columns = first.columns
    doubles = [f.name for f in first.schema.fields if isinstance(f.dataType, DoubleType)]
    rest = [c for c in columns if c not in doubles]
    both = first.select("*", F.lit(1).alias("_side")).unionByName(second.select(*columns, F.lit(-1).alias("_side")))
    left = in_changed_groups(both, columns, rest).groupBy(*columns).agg(F.sum("_side").alias("_more")).filter("_more != 0")
    if not doubles:
        return left.agg(F.coalesce(F.sum(F.abs("_more")), F.lit(0)).cast("bigint").alias("changed_rows"))
    left = left.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_more")))).withColumn("_side", F.signum("_more"))
    place = F.row_number().over(Window.partitionBy(*rest, "_side").orderBy(*doubles))
    values = lambda side: F.max(F.when(F.col("_side") == side, F.struct(*doubles)))
    pairs = left.withColumn("_place", place).groupBy(*rest, "_place").agg(values(1).alias("_a"), values(-1).alias("_b"))

    def same(name: str):
        a, b = F.col(f"_a.{name}"), F.col(f"_b.{name}")
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= relative * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    alone = F.col("_a").isNull() | F.col("_b").isNull()
    changed = F.when(alone, 1).when(reduce(lambda x, y: x & y, map(same, doubles)), 0).otherwise(2)
    return pairs.agg(F.coalesce(F.sum(changed), F.lit(0)).cast("bigint").alias("changed_rows"))
