"""Where the platform's tables live and how a batch is written to them idempotently.

A workspace is one folder on shared storage (by default under the session's
``spark.checkpoint.dir``) holding:

* ``bronze/<feed>``: flagged rows, partitioned by ``batch_id`` and ``is_quarantined``,
  so the valid and quarantined tables are two partition-pruned reads of one table;
* ``quality_log``: rule counts partitioned by ``flow`` and ``batch_id``;
* ``silver/<table>`` and ``gold/<table>``: published tables;
* ``_checkpoints/<flow>``: stream checkpoints and merge commit logs.

Every batch writes only partitions named by its own batch id, with dynamic
partition overwrite, so a batch that is retried after a failure replaces its own
earlier output instead of adding to it.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from cobbler.session import new_workspace
from cobbler.sources.feeds import CORRUPT, FEEDS, LINE_NO, Feed

BATCH = "batch_id"
#: Compression of stored tables; it takes less room than Parquet's default.
CODEC = "zstd"
#: Up to this many batches are written without bringing the rows of each together first.
FEW_BATCHES = 4
QUALITY_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), True),
        StructField("dataset", StringType(), True),
        StructField("rule_name", StringType(), True),
        StructField("passed_records", LongType(), True),
        StructField("failed_records", LongType(), True),
        StructField("flow", StringType(), True),
        StructField(BATCH, LongType(), True),
    ]
)


def ingest_flow(feed: Feed) -> str:
    """The flow that brings a feed into bronze."""
    return f"ingest_{feed.bronze}"


class CommitLog:
    """Finished batch ids of one flow, as empty marker files on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._jvm = jvm
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _marker(self, batch_id: int):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, str(batch_id))

    def done(self, batch_id: int) -> bool:
        return self._fs.exists(self._marker(batch_id))

    def commit(self, batch_id: int) -> None:
        self._fs.create(self._marker(batch_id), True).close()

    def ids(self) -> list[int]:
        """Every committed batch id, in order (empty before the first commit)."""
        if not self._fs.exists(self._path):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(self._path))

    def has(self) -> Column:
        """TRUE for rows whose ``batch_id`` is committed; ids are mostly without gaps, so the test is short."""
        ids = self.ids()
        if not ids:
            return F.lit(False)
        gaps = sorted(set(range(ids[0], ids[-1] + 1)) - set(ids)) if ids[-1] - ids[0] < 2 * len(ids) + 1000 else None
        if gaps is None:
            return F.col(BATCH).isin(ids)
        return F.col(BATCH).between(ids[0], ids[-1]) & ~F.col(BATCH).isin(gaps)


class Workspace:
    """Paths of one deployment's tables and checkpoints."""

    def __init__(self, spark: SparkSession, path: str | None = None, label: str = "cobbler"):
        self.spark = spark
        self.path = (path or new_workspace(spark, label)).rstrip("/")
        self._totals = Lock()

    def bronze_path(self, feed: Feed) -> str:
        return f"{self.path}/bronze/{feed.bronze}"

    def table_path(self, name: str) -> str:
        layer = name.split("_", 1)[0]
        return f"{self.path}/{layer}/{name}"

    def checkpoint(self, flow: str) -> str:
        return f"{self.path}/_checkpoints/{flow}"

    @property
    def quality_log_path(self) -> str:
        return f"{self.path}/quality_log"

    # ---- reading ---------------------------------------------------------

    def commits(self, flow: str) -> CommitLog:
        """The finished batches of a flow."""
        return CommitLog(self.spark, self.checkpoint(flow) + "/commits")

    def bronze(self, feed: Feed) -> DataFrame:
        """The flagged bronze rows of a feed's finished batches (none before the first).

        A batch whose ingestion stopped half-way is not read; its rows come back with
        the next one.
        """
        return self.bronze_written(feed).filter(self.commits(ingest_flow(feed)).has())

    def bronze_written(self, feed: Feed) -> DataFrame:
        """All stored bronze rows of a feed, those of unfinished batches too."""
        schema = StructType(
            feed.landed_schema.fields
            + [StructField("_ingested_at", TimestampType(), True), StructField(CORRUPT, StringType(), True), StructField(LINE_NO, LongType(), True)]
            + [StructField(BATCH, LongType(), True), StructField("is_quarantined", BooleanType(), True)]
        )
        return self.stored(self.bronze_path(feed), schema)

    def bronze_valid(self, feed: Feed) -> DataFrame:
        return self.bronze(feed).filter(~F.col("is_quarantined"))

    def bronze_quarantined(self, feed: Feed) -> DataFrame:
        return self.bronze(feed).filter(F.col("is_quarantined"))

    def table(self, name: str) -> DataFrame:
        """A published silver or gold table; raises AnalysisException when it is missing."""
        return self.spark.read.parquet(self.table_path(name))

    def quality_log(self) -> DataFrame:
        """Rule counts of every flow, without those of bronze batches that were not finished."""
        log = self.stored(self.quality_log_path, QUALITY_LOG_SCHEMA)
        for feed in FEEDS:
            log = log.filter((F.col("flow") != feed.bronze) | self.commits(ingest_flow(feed)).has())
        return log

    def stored(self, path: str, schema: StructType) -> DataFrame:
        """A stored table; empty before its first batch."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    # ---- writing ---------------------------------------------------------

    def write_batch(self, df: DataFrame, path: str, partition_by: list[str], in_place: bool = False) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

        Rows are first rebalanced on the partition columns: adaptive execution
        coalesces small partitions and splits a large (skewed) one over several
        tasks, so each partition gets a few files of the advisory size instead
        of one file per task and partition. With ``in_place`` every task writes the
        rows that it has, which saves that shuffle: for rows that are in few
        partitions, or already together by partition.
        """
        (
            (df if in_place else df.hint("rebalance", *partition_by)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
            .partitionBy(*partition_by)
            .parquet(path)
        )

    def publish(self, df: DataFrame, name: str) -> None:
        """Replace a whole published table."""
        df.write.mode("overwrite").option("compression", CODEC).parquet(self.table_path(name))

    def log_rules(self, metrics: DataFrame, flow: str, batch_id: int | None, run_id: str) -> None:
        """Record rule counts of one batch, or of several when ``metrics`` has a
        ``batch_id`` column; a retried batch replaces its own rows."""
        batch = F.col(BATCH) if batch_id is None else F.lit(batch_id).cast("bigint").alias(BATCH)
        rows = metrics.select(
            F.lit(run_id).alias("run_id"), "dataset", "rule_name", "passed_records", "failed_records",
            F.lit(flow).alias("flow"), batch,
        )
        self.write_batch(rows, self.quality_log_path, ["flow", BATCH])

    def log_rule_totals(self, totals: DataFrame, flow: str, batch_id: int, run_id: str) -> None:
        """Record what a run added to the rule counts of a table that changes in place.

        ``totals`` are the counts over the table as it is now. The counts logged under the
        flow's other batches are taken off, so all of them always add up to the table's own,
        a repeated run adds nothing, and a late change that mends an earlier row moves it
        from failed to passed.
        """
        totals = self.spark.createDataFrame(totals.collect(), totals.schema)  # one row per rule
        with self._totals:  # other tables log theirs at the same time, and a log can't be read while a part is replaced
            other = F.col(BATCH) != batch_id
            logged = self.quality_log().filter(F.col("flow") == flow).groupBy("dataset", "rule_name").agg(
                F.sum(F.when(other, F.col("passed_records"))).alias("_passed"),
                F.sum(F.when(other, F.col("failed_records"))).alias("_failed"),
                F.bool_and(other).alias("_unchanged"),
            )
            none = F.lit(0).cast("bigint")
            added = totals.join(logged, ["dataset", "rule_name"], "left").select(
                "dataset", "rule_name",
                (F.col("passed_records") - F.coalesce("_passed", none)).alias("passed_records"),
                (F.col("failed_records") - F.coalesce("_failed", none)).alias("failed_records"), "_unchanged",
            )
            rows = added.collect()  # one row per rule
            if not all(r["_unchanged"] and r["passed_records"] == r["failed_records"] == 0 for r in rows):
                self.log_rules(self.spark.createDataFrame(rows, added.schema), flow, batch_id, run_id)

    def create_empty(self, df: DataFrame, name: str, partition: str) -> None:
        """Store a table without rows, so that it can be read before its first batch."""
        df.drop(partition).limit(0).write.mode("overwrite").parquet(f"{self.table_path(name)}/{partition}=0")

    def exists(self, path: str) -> bool:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
