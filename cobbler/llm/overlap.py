"""Similarity join of documents on their sets of five-word shingles.

Two documents link when the Jaccard similarity of their sets reaches a threshold,
and linked documents form groups. The join is exact up to 64-bit hashes, and it
avoids comparing all pairs by using how sets relate:

* Documents with equal sets are one set.
* A set's shingles are ordered, the most common ones last, and only the first
  ones (the prefix that two linked sets must share) enter the index. An index
  list is cut into blocks by set size and position, and pairs of blocks whose
  sizes and positions rule out a link are skipped as a whole. Lists with the same
  members, such as those of a passage's shingles, are one list.
* Each set is first compared with one leader, the set that shares most of its
  lists, and follows it if they are at least half alike. Answers for the followers
  are derived from the leader's.
* Followers that link with their leader are in its group. One that doesn't can only
  link with another follower that differs from the leader in the same shingles, so
  followers of one leader are matched by an index of these differences.
* Leaders of different followers in a list are compared before the followers. Where
  the distance between them exceeds what the followers' own distances can make up,
  no pair of followers is formed (Jaccard distance is a metric).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from cobbler.llm.graph import components
from cobbler.llm.scratch import Scratch
from cobbler.llm.texts import mix, release, shingle_sets, slices
from cobbler.session import use_small_batches

#: Common shingles that are ordered last, at most; half a megabyte for each task.
COMMON = 1 << 16
#: Shingles counted together in a task before the common ones are passed on.
RUN = 1 << 22
#: Ids that may be broadcast to pick documents; beyond it they are joined.
FEW = 1 << 20
#: Least bits of the sketch that bounds how much two sets differ.
SKETCH = 1024
#: Members of an index list for each block and position band, on average.
BLOCK = 256
#: Similarity in percent from which a set follows its leader.
FOLLOWS = 50


def _key(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a set; 0 for the empty set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(shingles) else 0


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bucket, whether an odd number of shingles falls in it.

    Where the sketches of two sets differ, at least one shingle is in only one set.
    There are as many buckets as shingles or up to twice that, a power of two, so
    a longer sketch can be folded to the length of a shorter one.
    """
    size = max(SKETCH, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else SKETCH
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of a few megabytes of text, so that little is held of what is made from them."""
    for batch in batches:
        for first, part in slices(batch.column("text")):
            yield batch.slice(first, len(part))
        release()


def _common_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that at least four different sets of the task have, with the number of sets."""
    seen: set[int] = set()
    held, n = np.empty(RUN, np.uint64), 0

    def counted(every: np.ndarray) -> pa.RecordBatch:
        every.sort()  # in place, as a copy would double what the task holds
        many = np.unique(every[3:][every[3:] == every[:-3]])  # sorted, so the fourth of a kind equals the first
        sets = np.searchsorted(every, many, side="right") - np.searchsorted(every, many)
        return pa.record_batch({"shingle": many.view(np.int64), "sets": sets})

    for batch in _parts(batches):
        for shingles in shingle_sets(batch.column("text")):
            if (key := _key(shingles)) not in seen:
                seen.add(key)
                if n + len(shingles) > len(held):
                    yield counted(held[:n])
                    held, n = held if len(shingles) <= len(held) else np.empty(len(shingles), np.uint64), 0
                held[n : n + len(shingles)] = shingles
                n += len(shingles)
    yield counted(held[:n])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The most common shingles over all documents, sorted; at most ``COMMON``."""
    counts = docs.select("text").mapInArrow(_common_in_task, "shingle long, sets long")
    top = counts.groupBy("shingle").agg(F.sum("sets").alias("sets")).orderBy(F.desc("sets"), "shingle").limit(COMMON)
    return np.sort(np.array([r.shingle for r in top.select("shingle").collect()], np.int64).view(np.uint64))


def _described(percent: int, common):
    """Each document's set size and fingerprint, and the prefix of each set new to the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = common.value, set()
        for batch in _parts(batches):
            sizes, keys, rare, prefixes, sketches = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                n, key = len(shingles), _key(shingles)
                sizes.append(n)
                keys.append(key)
                sketches.append(_sketch(shingles))
                length = 0 if key in seen or not n else n - (percent * n + 99) // 100 + 1
                seen.add(key)
                if length and len(last):
                    is_common = last[np.minimum(np.searchsorted(last, shingles), len(last) - 1)] == shingles
                    rare.append(n - int(is_common.sum()))
                    shingles = np.concatenate([shingles[~is_common], shingles[is_common]])
                else:
                    rare.append(n)
                prefixes.append(shingles[:length].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)])
            places = np.cumsum([0, *map(len, sketches)])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int32()), "key": pa.array(keys, pa.int64()),
                "rare": pa.array(rare, pa.int32()),
                "sketch": pa.ListArray.from_arrays(pa.array(places, pa.int32()), np.concatenate([np.zeros(0, np.int64), *sketches])),
                "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int64), *prefixes])),
            })

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.record_batch({"key": pa.array(map(_key, sets), pa.int64()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


@F.arrow_udf(IntegerType())
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two sets have in common."""
    release()
    pairs = zip(a, b)
    return pa.array([
        len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), assume_unique=True))
        for x, y in pairs
    ], pa.int32())


@F.arrow_udf(ArrayType(LongType()))
def _differences(a: pa.Array, b: pa.Array) -> pa.Array:
    """The shingles that only one of two sets has: first those of ``a``, then those of ``b``, each sorted."""
    release()
    out, ends = [np.zeros(0, np.uint64)], [0]
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        out += [np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)]
        ends.append(ends[-1] + len(out[-2]) + len(out[-1]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(out).view(np.int64))


def _differing(a: str, b: str) -> Column:
    """In how many buckets two sketches differ; null if one is over twice as long."""
    xor = lambda x, y: x.bitwiseXOR(y)
    short = F.least(F.size(a), F.size(b))
    folded = lambda k: F.when(F.size(k) == short, F.col(k)).when(F.size(k) == 2 * short, F.zip_with(F.slice(k, 1, short), F.slice(k, short + 1, short), xor))
    return F.aggregate(F.zip_with(folded(a), folded(b), xor), F.lit(0), lambda x, y: x + F.bit_count(y))


class _Comparer:
    """Similarities of pairs of sets.

    The sketches settle most pairs that don't link; for the others the shingles are
    made anew from the texts.
    """

    def __init__(self, docs: DataFrame, first: DataFrame, percent: int, scratch: Scratch):
        self.docs, self.first, self.percent, self.scratch = docs, first, percent, scratch

    def shingles(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of ``a`` and ``b`` with the shingles of both; ``id_a`` and ``id_b`` name a document of each."""
        ids = self.scratch.keep(pairs.select(F.explode(F.array("id_a", "id_b")).alias("doc_id")).distinct())
        if ids.count() <= FEW:
            ids = F.broadcast(ids)
        sets = self.scratch.keep(self.docs.join(ids, "doc_id", "left_semi").select("text").mapInArrow(_sets, "key long, shingles binary"))
        side = lambda k: sets.select(F.col("key").alias(k), F.col("shingles").alias(f"shingles_{k}"))
        return pairs.join(side("a"), "a").join(side("b"), "b")

    def __call__(self, pairs: DataFrame, exact: int | None = None) -> DataFrame:
        """The distinct pairs of keys ``a`` and ``b`` with ``linked`` and ``distance``.

        The distance is exact for pairs that are at least ``exact`` percent alike (the
        linked ones by default), and a lower bound for others.
        """
        exact, before = self.percent if exact is None else exact, self.scratch.count
        side = lambda k: self.first.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(f"sketch_{k}"), F.col("first_id").alias(f"id_{k}"))
        differ = F.greatest(F.abs(F.col("n_a") - F.col("n_b")), F.coalesce(_differing("sketch_a", "sketch_b"), F.lit(0)))
        pairs = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("both", F.col("n_a") + F.col("n_b")).withColumn("differ", differ)
        pairs = self.scratch.keep(pairs.select("a", "b", "id_a", "id_b", "both", "differ"))
        near_enough = F.col("differ") * (100 + exact) <= F.col("both") * (100 - exact)
        far = pairs.where(~near_enough).select("a", "b", F.lit(False).alias("linked"), (1 - (F.col("both") - F.col("differ")) / (F.col("both") + F.col("differ"))).alias("distance"))
        near = self.shingles(pairs.where(near_enough)).withColumn("shared", _shared("shingles_a", "shingles_b"))
        union = F.col("both") - F.col("shared")
        near = near.select("a", "b", (F.col("shared") * 100 >= union * self.percent).alias("linked"), (1 - F.col("shared") / union).alias("distance"))
        compared = self.scratch.keep(near.unionByName(far))
        self.scratch.drop(before + 1, self.scratch.count - 1)  # the pairs and their shingles
        return compared


def _index(described: DataFrame, scratch: Scratch) -> DataFrame:
    """Index entries of shingles that several sets have, with the key of the list's ``pivot``.

    The pivot is the set with the smallest share of rare shingles. The text that
    others were copied from has none of the copies' own changes, so it leads them.
    """
    entries = described.select("key", "n", "rare", F.posexplode("prefix").alias("pos", "shingle"))
    entries = entries.withColumn("own", F.struct((1000 * F.col("rare") / F.col("n")).cast("int").alias("share"), "key"))
    rare = entries.where("pos < rare").selectExpr(
        "shingle", "key", "n", "pos", "min(own) over (partition by shingle) first", "max(own) over (partition by shingle) last")
    common = entries.where("pos >= rare")
    pivots = common.groupBy("shingle").agg(F.min("own").alias("first"), F.max("own").alias("last"))  # COMMON rows at most
    lists = rare.unionByName(common.drop("rare", "own").join(F.broadcast(pivots), "shingle"))
    return scratch.keep(lists.where("first != last").select("shingle", "key", "n", "pos", F.col("first.key").alias("pivot")))


def _leaders(index: DataFrame) -> DataFrame:
    """For each set ``a`` the pivot ``b`` that shares most of its lists."""
    ties = index.where("key != pivot").groupBy("key", "pivot").agg(F.count("*").alias("lists"))
    best = ties.groupBy("key").agg(F.max(F.struct("lists", "pivot")).alias("best"))
    return best.select(F.col("key").alias("a"), F.col("best.pivot").alias("b"))


def _fellows(followers: DataFrame, first: DataFrame, percent: int, compare: _Comparer, scratch: Scratch) -> DataFrame:
    """Pairs of followers of one leader, not both linked with it, that may link.

    Let X and Y be what two sets have different from their leader. The sets differ in
    the shingles that only one of X and Y has. If the first set is too far from the
    leader to link, X and Y must share over half of Y, but for the sets' sizes. So
    only the first part of each difference enters the index, with the shingles that
    the leader lacks in front: chance changes are in no other set.
    """
    apart = followers.where("key != leader").groupBy("leader").agg(F.count("*").alias("size"), F.min("linked").alias("all_linked"))
    apart = apart.where("size > 1 and not all_linked").select("leader")
    side = lambda k: first.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("first_id").alias(f"id_{k}"))
    found = followers.where("key != leader").join(apart, "leader").selectExpr("key a", "leader b", "linked", "label")
    found = compare.shingles(scratch.keep(found.join(side("a"), "a").join(side("b"), "b")))
    found = found.withColumn("differences", _differences("shingles_a", "shingles_b")).withColumn("d", F.size("differences"))
    scale, loss = 100 + percent, 100 - percent
    shared = F.when(F.col("linked"), F.floor((F.col("d") * scale - loss * (F.col("n_a") - F.col("n_b"))) / (2 * scale)) + 1).otherwise(
        F.greatest(F.lit(1), F.ceil((F.col("d") * scale - loss * (F.col("n_a") + F.col("n_b"))) / (2 * scale))))
    entries = found.withColumn("part", F.slice("differences", F.lit(1), F.greatest(F.lit(0), F.col("d") - shared + 1).cast("int")))
    entries = scratch.keep(entries.select("b", "a", "linked", "label", "d", F.col("n_a").alias("n"), F.posexplode("part").alias("pos", "shingle")))
    return entries.where("not linked").alias("x").join(entries.alias("y"), F.expr(f"""
        x.b = y.b and x.shingle = y.shingle and x.label != y.label and (y.linked or x.a < y.a)
        and 2 * {scale} * least(x.d - x.pos, y.d - y.pos) >= {scale} * (x.d + y.d) - {loss} * (x.n + y.n)""")).selectExpr(
        "least(x.a, y.a) a", "greatest(x.a, y.a) b").distinct()


def _may_link(percent: int, a: str | Column, b: str | Column, most: str = "", least: str = "") -> Column:
    """Whether sizes ``n`` and positions ``pos`` of a shared shingle allow a link.

    For blocks, ``most`` and ``least`` prefix the extremes of their members.
    """
    col = lambda side, name: side[name] if isinstance(side, Column) else F.col(f"{side}.{name}")
    size = (col(a, most + "n") * 100 >= col(b, least + "n") * percent) & (col(b, most + "n") * 100 >= col(a, least + "n") * percent)
    reach = 1 + F.least(col(a, most + "pos"), col(b, most + "pos")) + F.least(col(a, most + "rest"), col(b, most + "rest"))
    return size & (reach * (100 + percent) >= percent * (col(a, least + "n") + col(b, least + "n")))


def _blocks(index: DataFrame, followers: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Index lists whose members follow several leaders, cut into blocks of one leader.

    From here on an entry's position counts only the earlier shingles that some
    other set has too, as no others can be shared. Of the lists with the same
    members only the first is used: two sets that share any of them share that one.
    """
    members = index.drop("pivot").join(followers, "key", "left").selectExpr(
        "shingle", "key", "n", "dense_rank() over (partition by key order by pos) - 1 pos", "n - pos - 1 rest", "lag(pos) over (partition by key order by pos) <=> pos again",
        "coalesce(label, key) label", "coalesce(leader, key) leader", "coalesce(distance, 0D) distance", "coalesce(linked, true) linked")
    members = scratch.keep(members.where("not again").drop("again"))  # copies read by several tasks have an entry from each
    lists = members.groupBy("shingle").agg(
        *(f(c).alias(f"{f.__name__}_{c}") for c in ("label", "leader") for f in (F.min, F.max)),
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("keys"), F.min(F.struct("key", "pos")).alias("first"))
    lists = lists.where("min_label != max_label and min_leader != max_leader").groupBy("size", "keys", "first.key").agg(F.min(F.struct("first.pos", "shingle")).alias("list"))
    mixed = scratch.keep(lists.select("list.shingle", "size"))
    blocks = members.join(mixed, "shingle").groupBy(
        "shingle", "leader", F.floor(F.log("n") / np.log(100 / percent)).alias("band"), F.floor(64 * F.col("pos") / F.col("n")).alias("place"),
        F.expr(f"pmod(key, 1 + size div {BLOCK})").alias("part"),
    ).agg(
        F.collect_list(F.struct("key", "n", "pos", "rest", "label", "distance")).alias("sets"), F.min("linked").alias("linked"), F.max("distance").alias("distance"),
        *(f(c).alias(f"{f.__name__}_{c}") for c in ("n", "pos", "rest", "label") for f in (F.min, F.max)),
    )
    return scratch.keep(blocks.withColumn("block", F.struct("leader", "band", "place", "part")))


def _between(blocks: DataFrame, percent: int, compare: _Comparer, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The compared pairs of leaders, and the pairs of their followers that these leave open."""
    pairs = blocks.alias("a").join(blocks.alias("b"), F.expr(
        "a.shingle = b.shingle and a.leader < b.leader and (a.min_label != b.max_label or a.max_label != b.min_label)") & _may_link(percent, "a", "b", "max_", "min_"))
    pairs = scratch.keep(pairs.selectExpr(
        "a.shingle", "a.leader p", "b.leader q", "a.block block_a", "b.block block_b", "a.linked and b.linked linked", "a.distance + b.distance slack"))
    leaders = compare(pairs.selectExpr("p a", "q b").distinct())
    limit = 1 - percent / 100 + 1e-9
    known = leaders.selectExpr("a p", "b q", "distance apart", "linked joined")
    left = pairs.where("slack > 0").join(known, ["p", "q"]).where(f"not (joined and linked) and apart - slack <= {limit}")
    side = lambda k: blocks.select("shingle", F.col("block").alias(f"block_{k}"), F.col("sets").alias(f"sets_{k}"))
    left = left.join(side("a"), ["shingle", "block_a"]).join(side("b"), ["shingle", "block_b"])
    return leaders, _open_pairs(left, percent, limit)


def _open_pairs(blocks: DataFrame, percent: int, limit: float) -> DataFrame:
    """The distinct pairs of a set in ``sets_a`` and one in ``sets_b`` that their leaders leave open.

    Two sets often meet in many lists. So the sets that one may link with are gathered
    from all lists before a row is made for each of them. Such a group is of one leader
    and one part of its followers, so it stays as small as a block in each list.
    """
    fewer = F.size("sets_a") <= F.size("sets_b")
    either = lambda yes, no: F.when(fewer, F.col(yes)).otherwise(F.col(no))
    found = blocks.select("apart", F.explode(either("sets_a", "sets_b")).alias("x"), either("sets_b", "sets_a").alias("sets"), either("block_b", "block_a").alias("block"))
    x, apart = F.col("x"), F.col("apart")

    def is_open(y: Column) -> Column:
        slack = x["distance"] + y["distance"]
        return (x["label"] != y["label"]) & (slack > 0) & (apart - x["distance"] - y["distance"] <= limit) & _may_link(percent, x, y)

    found = found.select("x.key", "block.leader", "block.part", F.transform(F.filter("sets", is_open), lambda y: y["key"]).alias("others")).where("size(others) > 0")
    found = found.groupBy("key", "leader", "part").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
    return found.select("key", F.explode("others").alias("other")).selectExpr("least(key, other) a", "greatest(key, other) b").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``
    (the size of its set) and ``component_id``, the smallest ``doc_id`` of its
    group. Words are runs without ASCII white space, with A-Z in lower case.

    * A null or wordless text has an empty set and is a group of its own.
    * Rows with one ``doc_id`` are one document: their groups are joined.
    * A null ``doc_id`` links with nothing and has a null ``component_id``.
    """
    spark = use_small_batches(docs.sparkSession)
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = spark.sparkContext.broadcast(common_shingles(docs))
    described = scratch.keep(docs.mapInArrow(_described(percent, common), "doc_id long, n int, key long, rare int, sketch array<long>, prefix array<long>"))
    known = described.where("n > 0 and doc_id is not null")
    first = scratch.keep(known.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    index = _index(described, scratch)
    compare = _Comparer(docs.where("doc_id is not null"), first, percent, scratch)

    follows = min(FOLLOWS, percent)
    led = scratch.keep(compare(_leaders(index), follows).where(F.col("distance") <= 1 - follows / 100))
    groups = components(led.where("linked"), "a", "b", scratch).withColumnsRenamed({"node": "key", "component_id": "label"})
    followers = led.selectExpr("a key", "b leader", "distance", "linked").join(groups, "key", "full")
    followers = scratch.keep(followers.selectExpr("key", "coalesce(leader, key) leader", "coalesce(distance, 0D) distance", "coalesce(linked, true) linked", "coalesce(label, key) label"))
    fellows = _fellows(followers, first, percent, compare, scratch)
    leaders, others = _between(_blocks(index, followers, percent, scratch), percent, compare, scratch)
    links = compare(fellows.unionByName(others).distinct())
    links = led.select("a", "b", "linked").unionByName(leaders.select("a", "b", "linked")).unionByName(links.select("a", "b", "linked")).where("linked")
    named = lambda k: first.select(F.col("key").alias(k), F.col("first_id").alias(f"{k}_id"))
    links = links.join(named("a"), "a").join(named("b"), "b").select("a_id", "b_id")
    same = known.join(first.select("key", "first_id"), "key").where("doc_id != first_id")
    repeated = same.select(F.col("doc_id").alias("a_id"), F.col("first_id").alias("b_id"))
    again = known.groupBy("doc_id").agg(F.count_distinct("key").alias("sets")).where("sets > 1").select("doc_id")
    links = links.unionByName(repeated.join(again, repeated.a_id == again.doc_id, "left_semi"))
    groups = scratch.keep(components(links, "a_id", "b_id", scratch).withColumnRenamed("node", "first_id"))
    out = described.select("doc_id", "n", "key").join(first.select("key", "first_id"), "key", "left")
    out = out.withColumn("first_id", F.when(F.col("n") > 0, F.col("first_id")).otherwise(F.col("doc_id")))
    out = out.join(groups, "first_id", "left")
    return out.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first_id")).alias("component_id"))
