"""Joins for large and skewed tables: broadcast only behind a size check, hot keys spread
over tasks, and the state that was valid at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest estimated size of a side that may be broadcast explicitly. Estimates start from the
# size of compressed files, and rows in memory can take ten times as much.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# Rows of one key that a task joins; a key with more is spread over several tasks.
HOT_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for a DataFrame's optimised plan, if it has one."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join, broadcasting ``small`` only when its estimated size is below ``limit``.

    Beyond the limit the join is left to the planner, which shuffles both sides and,
    with adaptive execution on, splits skewed partitions of the big side.
    """
    size = estimated_bytes(small)
    if size is not None and size <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_counted(big: DataFrame, small: DataFrame, on, how: str, rows: int, row_bytes: int,
                 limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join, broadcasting ``small`` when its counted ``rows`` times a bound on its
    row width fit under ``limit``; otherwise a shuffle join, whose skewed
    partitions adaptive execution splits."""
    if rows * row_bytes <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_spread(many: DataFrame, few: DataFrame, on: str, rows: int = HOT_ROWS, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Inner join on one column in which a hot key of ``many`` is shared by several tasks.

    A small ``few`` is broadcast. Otherwise a key with more than ``rows`` rows in ``many`` is
    cut into parts of about that size, and its rows in ``few`` are copied to each part. There
    is at most one hot key for every ``rows`` rows, so their list stays small enough to broadcast.
    """
    size = estimated_bytes(few)
    if size is not None and size <= limit:
        return many.join(F.broadcast(few), on)
    counts = many.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_rows"))
    hot = F.broadcast(counts.filter(F.col("_rows") > rows).select(on, F.ceil(F.col("_rows") / rows).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = many.join(hot, on, "left").withColumn("_part", F.pmod(F.xxhash64(*many.columns), parts).cast("int"))
    copied = few.join(hot, on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [on, "_part"]).drop("_part")


def join_valid_at(events: DataFrame, at: str, states: DataFrame, since: str, key: str, unit: str = "month") -> DataFrame:
    """``events`` with ``state``: the row of ``states`` of the same key that was the last to begin by the time ``at``.

    ``state`` is a struct, and NULL without a key, a time or an earlier row. A state that begins
    at the moment of an event is already valid. ``states`` has one row for each key and time.

    Events and states of a key are put on one time line, and each event takes the last state
    before it, so no event meets the key's other states. The units of time of a key are separate
    parts of the line, so a hot key is spread over tasks; a part starts from the last state before it.
    """
    period = lambda c: F.date_trunc(unit, c).alias("period")
    moments = events.select(F.col(key).alias("key"), F.col(at).alias("at"), period(at), F.struct(*events.columns).alias("event"))
    known = moments.filter("key is not null and at is not null")
    begun = states.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(since).alias("at"), period(since), F.struct(*states.columns).alias("state"))
    # The state that each part with events starts with: the last one of an earlier part.
    asked = known.select("key", "period").distinct().withColumn("asked", F.lit(True))
    last = begun.groupBy("key", "period").agg(F.max(F.struct("at", "state")).alias("last"))
    earlier = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = asked.join(last, ["key", "period"], "full").withColumn("last", F.last("last", ignorenulls=True).over(earlier))
    carried = carried.filter("asked and last is not null").select("key", "last.at", "period", "last.state")
    way = Window.partitionBy("key", "period").orderBy("at", F.col("event").isNotNull())
    line = known.unionByName(begun.unionByName(carried), allowMissingColumns=True)
    placed = line.withColumn("state", F.last("state", ignorenulls=True).over(way.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    others = moments.filter("key is null or at is null").select("event")
    return placed.filter("event is not null").select("event", "state").unionByName(others, allowMissingColumns=True).select("event.*", "state")
