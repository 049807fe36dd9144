"""Session helpers: time zone, shared storage root and a local session for tests."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Bytes of a batch of rows for a Python worker, about.
BATCH_BYTES = 4 << 20
#: Jobs that run at the same time, at most.
MOST_TOGETHER = 8


def use_utc(spark: SparkSession) -> SparkSession:
    """Evaluate dates and times in UTC.

    Every business rule of the platform is stated in UTC (order days, run dates,
    cut-offs), so the session zone is pinned before any date is derived.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Hand rows to Python workers a few megabytes at a time.

    Spark's default is up to 10,000 rows or 64 MB. Rows with whole texts reach that, and
    every running task holds such a batch in the executor and again in its worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and stream checkpoints.

    The folder is the cluster's ``spark.checkpoint.dir``, which every executor can
    reach. Only a local session without that setting gets a private folder, so
    tests and single-machine runs work without configuration; a cluster session
    without it is refused rather than writing to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cobbler-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_together(jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent jobs at the same time and return their results in order.

    While one job has few tasks left or is being planned or committed, the others use the
    idle cores. If jobs fail, the error of the first one is raised once all have ended.
    """
    with ThreadPoolExecutor(MOST_TOGETHER) as pool:
        started = [pool.submit(inheritable_thread_target(job)) for job in jobs]
    return [s.result() for s in started]


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs (AQE on, UTC, no UI).

    Without ``checkpoint_dir`` the session gets a fresh private folder for its
    tables and checkpoints.
    """
    checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="cobbler-")
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .appName("cobbler")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
