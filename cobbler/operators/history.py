"""Change data capture and snapshot merges, expressed as keyed DataFrame reductions.

* ``scd2_history``: every version of every key (type 2). Per key one change per
  sequence value survives (the greatest row), versions are ordered by sequence,
  NULL fields inherit the previous value, and ``__END_AT`` is the next version's
  sequence. One shuffle on the key serves the de-duplication and the window;
  keys with very many changes are cut into sequence ranges first (``seq_ranges``).
* ``current_state``: the open version of each key, computed as an aggregate
  (last non-NULL value per column by sequence) instead of materialising the
  history; it equals ``scd2_history`` filtered to ``__END_AT IS NULL``.
* ``scd1_latest``: type 1, the highest sequence wins as a whole row.
* ``snapshot_upsert``: export rows, the newest file winning per key.

Arrival order never matters: everything is ordered by the sequence column, so a
late change takes its place by sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobbler.functions.ordering import latest_by
from cobbler.operators.joins import join_counted
from cobbler.session import shared_root

START, END = "__START_AT", "__END_AT"
RANGE, HOT = "_range", "_hot"
# A key with more changes than this is split over several tasks.
HOT_KEY_ROWS = 1_000_000
# Groups of keys that are counted first, to tell whether any key can be that large.
KEY_GROUPS = 1 << 16
# Most sequence ranges one key is cut into.
MAX_RANGES = 16384
# Bytes of a broadcast row beyond its key's own bytes (row header, count, range id).
ROW_OVERHEAD = 32
# Assumed bytes of one carried field of a hot range, for the carry's broadcast decision.
CARRY_FIELD_BYTES = 64


def dedupe_changes(changes: DataFrame, key: str, seq: str = "ts_ms", by: Sequence[str] = ()) -> DataFrame:
    """One change per (key, sequence): the greatest change row; exact repeats collapse.

    It is an aggregate on (key, ``by``, sequence), so repeats are combined map-side
    and the rows of one key spread over tasks by sequence. ``by`` names columns
    that are functions of (key, sequence), such as the range tag of
    ``seq_ranges``; the input is then hash-partitioned on (key, ``by``) first, so
    a later window over (key, ``by``) reuses the same shuffle.
    """
    cols = changes.columns
    groups = [key, *by, seq]
    payload = [c for c in cols if c not in groups]
    if by:
        changes = changes.repartition(key, *by)
    best = latest_by(changes, groups, [], payload)
    return best.select(*cols)


def seq_ranges(
    changes: DataFrame, key: str, seq: str = "ts_ms", hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, int, int] | None:
    """Tag each change with ``_range``; None when no key has more than ``hot_rows`` changes.

    A key with n > ``hot_rows`` changes is cut into ceil(n / ``hot_rows``) (at
    most ``MAX_RANGES``) contiguous sequence ranges at approximate quantiles of
    its sequence; every other key is one range (0), and ``_hot`` marks the rows
    of cut keys. Rows with one sequence value share a range and ranges follow
    sequence order, so the tag only balances work: results built on it are exact
    whatever the cut points.

    Returns the tagged rows, the number of ranges of hot keys and a bound on the
    bytes of one hot key, measured with the hot keys in one aggregate (four
    numbers reach the driver). Hot keys number at most rows / ``hot_rows``; a
    lookup table is broadcast only when its counted rows times its measured
    width fit.
    """
    # No key has more changes than all keys of its hash together, and counting those takes no shuffle of the keys.
    groups = changes.groupBy(F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("_group")).count()
    if (groups.agg(F.max("count")).first()[0] or 0) <= hot_rows:
        return None
    shared_root(changes.sparkSession)
    # Checkpointed to shared storage, so the counts are aggregated once for both
    # the driver's numbers and the lookups below; only hot keys are stored.
    counts = (
        changes.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > hot_rows).checkpoint()
    )
    top, keys, ranges, longest = counts.agg(
        F.max("_n"), F.count(F.lit(1)), F.sum(F.least(F.lit(MAX_RANGES), F.ceil(F.col("_n") / F.lit(hot_rows)))),
        F.max(F.octet_length(F.col(key).cast("string"))),
    ).first()
    if top is None:
        return None
    key_bytes = ROW_OVERHEAD + int(longest or 0)
    m = int(min(MAX_RANGES, max(2, -(-top // hot_rows))))
    hot_keys = join_counted(changes.select(key, seq), counts, key, "inner", keys, key_bytes + 8)
    quantiles = hot_keys.groupBy(key).agg(
        F.max("_n").alias("_n"),
        F.percentile_approx(seq, [i / m for i in range(1, m)], max(10000, 4 * m)).alias("_q"),
    )
    pieces = F.least(F.lit(m), F.ceil(F.col("_n") / F.lit(hot_rows))).cast("int")
    cuts = quantiles.select(
        key,
        F.array_distinct(
            F.transform(
                F.sequence(F.lit(1), pieces - 1),
                lambda i: F.element_at(F.col("_q"), (i * F.lit(m) / pieces).cast("int")),
            )
        ).alias("_cuts"),
    )
    tagged = join_counted(changes, cuts, key, "left", keys, key_bytes + 8 * (int(ranges) // max(keys, 1) + 1))
    in_range = F.size(F.filter(F.col("_cuts"), lambda c: c <= F.col(seq)))
    tagged = tagged.select(
        *changes.columns,
        F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(in_range).alias(RANGE),
        F.col("_cuts").isNotNull().alias(HOT),
    )
    return tagged, int(ranges), key_bytes


def scd2_history(
    changes: DataFrame, key: str, fields: Sequence[str], seq: str = "ts_ms", hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Type-2 history with NULL-ignoring updates: fields, seq, __START_AT, __END_AT.

    Versions are filled forward by a window over the key. A key with more than
    ``hot_rows`` changes is first cut into sequence ranges (``seq_ranges``) so
    that no task holds all of its changes: each range is filled on its own, then
    the last non-NULL value of every field before the range and the first
    sequence after it, from a per-range summary whose size is bounded by the
    number of ranges, complete its first versions and its last end.
    """
    split = seq_ranges(changes, key, seq, hot_rows)
    if split is None:
        tagged = None
        d = dedupe_changes(changes.repartition(key), key, seq)
        parts = [key]
    else:
        tagged, ranges, key_bytes = split
        d = dedupe_changes(tagged, key, seq, [RANGE])
        parts = [key, RANGE]
    order = Window.partitionBy(*parts).orderBy(seq)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = [
        (F.col(f) if f == key else F.last(f, ignorenulls=True).over(running)).alias(f) for f in fields
    ]
    local = d.select(
        *filled,
        *([] if tagged is None else [F.col(RANGE), F.col(HOT)]),
        F.col(seq),
        F.col(seq).alias(START),
        F.lead(seq).over(order).alias(END),
    )
    if tagged is None:
        return local
    payload = [f for f in fields if f != key]
    # Only the rows of hot keys take part: filtered before their own shuffle.
    summary = (
        dedupe_changes(tagged.filter(F.col(HOT)), key, seq, [RANGE])
        .groupBy(key, RANGE)
        .agg(
            *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(seq))).alias(f) for f in payload],
            F.min(seq).alias("_first"),
        )
    )
    by_range = Window.partitionBy(key).orderBy(RANGE)
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key, RANGE,
        *[F.last(f, ignorenulls=True).over(before).alias(f"_carry_{f}") for f in payload],
        F.lead("_first").over(by_range).alias("_next"),
    )
    joined = join_counted(local, carry, [key, RANGE], "left", ranges, key_bytes + CARRY_FIELD_BYTES * len(fields))
    return joined.select(
        *[(F.col(f) if f == key else F.coalesce(F.col(f), F.col(f"_carry_{f}")).alias(f)) for f in fields],
        F.col(seq),
        F.col(START),
        F.coalesce(F.col(END), F.col("_next")).alias(END),
    )


def open_versions(history: DataFrame) -> DataFrame:
    """The current version of each key of a type-2 history."""
    return history.filter(F.col(END).isNull())


def current_state(changes: DataFrame, key: str, fields: Sequence[str], seq: str = "ts_ms") -> DataFrame:
    """The open type-2 version per key without building the history.

    Each field takes its value from the latest de-duplicated change where it is not
    NULL (``max_by`` over a sequence that is NULL where the field is NULL), which is
    exactly what filling forward leaves in the last version. It is an aggregate, so
    it is combined map-side and a key with many changes never needs a sorted window.
    """
    d = dedupe_changes(changes, key, seq)
    aggs = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(seq))).alias(f) for f in fields if f != key
    ]
    agg = d.groupBy(key).agg(*aggs, F.max(seq).alias(seq))
    return agg.select(
        *[F.col(f) for f in fields],
        F.col(seq),
        F.col(seq).alias(START),
        F.lit(None).cast("bigint").alias(END),
    )


def scd1_latest(changes: DataFrame, key: str, fields: Sequence[str], seq: str = "ts_ms") -> DataFrame:
    """Type 1: per key, the change with the highest sequence as a whole row (NULLs included).

    Ties on the sequence go to the greatest change row, compared field by field in
    the change feed's column order.
    """
    payload = [c for c in changes.columns if c != key]
    best = latest_by(changes, [key], [F.col(seq)], payload)
    return best.select(*fields, seq)


def snapshot_upsert(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Latest export row per key: by landed_at, then file name, then the greatest row."""
    payload = [f for f in fields if f != key]
    best = latest_by(rows, [key], [F.col("landed_at"), F.col("source_file")], payload)
    return best.select(*fields)


def latest_snapshot(rows: DataFrame, keys: Sequence[str], date_col: str, fields: Sequence[str]) -> DataFrame:
    """Newest row per key group by ``date_col`` (NULL lowest), then the greatest row."""
    payload = [f for f in fields if f not in keys]
    best = latest_by(rows, list(keys), [F.col(date_col)], payload)
    return best.select(*fields)
