"""Scheduled batch jobs: ingestion of newly landed files, the silver and gold
transformation, and the gated daily run.

All three keep their tables in one ``Workspace`` and move forward by batch ids:

* ingestion reads the landed rows that no earlier ingestion took and that arrived
  by the run's cut-off, flags them with the bronze rules and writes them as
  one numbered bronze batch;
* each silver table keeps its own commit log of the bronze batches it has
  absorbed, so a transformation applies exactly the bronze batches that arrived
  since it last ran, whatever ran in between;
* keyed silver tables (histories, current items, exports) are rebuilt bucket by
  bucket from their change logs (``KeyedMerge``), append-only logs get one
  partition per bronze batch, and the five gold marts are recomputed from the
  stored silver tables and overwritten.

Every write replaces only partitions named by its batch (dynamic partition
overwrite) before the batch is committed, so a job stopped at any point is
simply run again: finished batches are skipped and a half-written one is
replaced, never added twice.

``Platform`` adds generations for full refreshes: a refresh builds a new
workspace beside the live one and switches a pointer to it only after it
succeeded, so checkpoints and outputs are reset together and a refresh whose
gate fails leaves the live silver and gold tables as they were.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.functions.timeparse import utc_literal
from cobbler.operators import conform, history, monitoring as mon
from cobbler.operators.quality import FLAG, flag
from cobbler.operators.silver_rules import LINE_TOTAL_MATCHES
from cobbler.plans import monitor_queries
from cobbler.plans.incremental_queries import MergedFeed, apply_batches, cdc_feeds, snapshot_feeds
from cobbler.plans.warehouse import DEFAULT_AS_OF, DEFAULT_RUN_DATE, Warehouse
from cobbler.session import new_workspace, run_together
from cobbler.sources.feeds import FEEDS, Feed
from cobbler.sources.landed import Landed
from cobbler.streaming.flows import SILVER_LOGS, append_silver_log, pending_batches, write_bronze
from cobbler.streaming.merge import DEFAULT_BUCKETS, BUCKET, FileLedger, KeyedTable, landed_in
from cobbler.streaming.storage import BATCH, Workspace, ingest_flow

DAY = dt.timedelta(days=1)
log = logging.getLogger(__name__)
ITEMS = "silver_order_items_all"

GOLD = ("gold_daily_revenue", "gold_customer_360", "gold_product_performance",
        "gold_funnel_analysis", "gold_fulfillment_health")

# Tables a transformation publishes, in report order.
PUBLISHED = (
    "silver_orders", "silver_customers", "silver_order_items", "silver_order_items_quarantined",
    "silver_products", "silver_categories", "silver_clickstream", "silver_inventory", *GOLD,
)


# ---- ingestion --------------------------------------------------------------------


def ingest_days(
    ws: Workspace, landed: Landed, until: dt.datetime | None = None, feeds: Sequence[Feed] = FEEDS,
    run_id: str | None = None,
) -> dict[str, int]:
    """Landing → bronze for every row that landed before ``until`` and is not ingested yet.

    ``FileLedger`` tells which rows are new, from their file names and landing times alone.
    One ingestion is one bronze batch with a number of its own, which readers see once it is
    committed, so one that stops half-way leaves nothing behind. Returns the batch id per
    feed (none when nothing new has landed).
    """
    run_id = run_id or uuid.uuid4().hex

    def ingest(feed: Feed) -> int | None:
        rows = landed.feed(feed)
        if until is not None:
            rows = rows.filter(F.col("landed_at") < utc_literal(until))
        ledger = FileLedger(ws, ingest_flow(feed))
        new = landed_in(rows, ledger.take(rows), ledger.taken)
        if new is None:
            return None
        write_bronze(ws, feed, new, ledger.run, run_id)
        ledger.commit()
        return ledger.run

    batches = run_together(partial(ingest, feed) for feed in feeds)
    return {feed.bronze: batch for feed, batch in zip(feeds, batches) if batch is not None}


# ---- silver -----------------------------------------------------------------------


def keyed_feeds(as_of: dt.datetime = DEFAULT_AS_OF) -> list[MergedFeed]:
    """Orders, customers, current items (with the line-total flag), products and categories."""
    orders, customers, items = cdc_feeds(as_of)
    flagged_items = MergedFeed(
        items.feed, items.to_changes,
        KeyedTable(ITEMS, "order_item_id",
                   lambda log: flag(history.scd1_latest(log, "order_item_id", conform.ORDER_ITEM_FIELDS),
                                    (LINE_TOTAL_MATCHES,))),
        items.rules,
    )
    return [orders, customers, flagged_items, *snapshot_feeds()]


def merge_keyed(ws: Workspace, as_of: dt.datetime = DEFAULT_AS_OF, buckets: int = DEFAULT_BUCKETS,
                run_id: str | None = None) -> None:
    """Absorb every new bronze batch into the keyed silver tables, then commit it per table."""
    run_id = run_id or uuid.uuid4().hex

    def merge(m: MergedFeed) -> None:
        done, pending = pending_batches(ws, m.feed, m.table.name)
        apply_batches(ws, m, ws.bronze(m.feed), pending, buckets, run_id)
        for b in pending:
            done.commit(b)

    run_together(partial(merge, m) for m in keyed_feeds(as_of))


def append_logs(ws: Workspace, run_id: str | None = None) -> None:
    """Append the new bronze-valid batches of clickstream and inventory to their silver logs."""
    run_id = run_id or uuid.uuid4().hex
    run_together(partial(append_silver_log, ws, name, run_id) for name in SILVER_LOGS)


class StoredWarehouse(Warehouse):
    """The warehouse over a workspace's stored bronze and silver tables.

    Gold marts and report counts inherit their definitions from ``Warehouse``;
    only where the bronze and silver rows come from changes. A missing table
    raises ``AnalysisException`` when it is asked for.
    """

    def __init__(self, ws: Workspace, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = ws.spark
        self.ws = ws
        self.as_of = as_of
        self.bronze_source = ws.bronze

    def _stored(self, name: str) -> DataFrame:
        df = self.ws.table(name)
        return df.drop(*[c for c in (BUCKET, BATCH) if c in df.columns])

    def silver_orders(self) -> DataFrame:
        return self._stored("silver_orders")

    def silver_customers(self) -> DataFrame:
        return self._stored("silver_customers")

    def current_orders(self) -> DataFrame:
        return history.open_versions(self.silver_orders())

    def current_customers(self) -> DataFrame:
        return history.open_versions(self.silver_customers())

    def order_items_current(self) -> DataFrame:
        return self.order_items_split().drop(FLAG)

    def order_items_split(self) -> DataFrame:
        return self._stored(ITEMS)

    def silver_order_items(self) -> DataFrame:
        return self._stored("silver_order_items")

    def silver_order_items_quarantined(self) -> DataFrame:
        return self._stored("silver_order_items_quarantined")

    def silver_products(self) -> DataFrame:
        return self._stored("silver_products")

    def silver_categories(self) -> DataFrame:
        return self._stored("silver_categories")

    def silver_clickstream(self) -> DataFrame:
        return self._stored("silver_clickstream")

    def silver_inventory(self) -> DataFrame:
        return self._stored("silver_inventory")

    def gold(self, name: str) -> DataFrame:
        return self.ws.table(name)

    @cached_property
    def builders(self) -> dict[str, Callable[[], DataFrame]]:
        """How each gold mart is computed from the stored silver tables."""
        return {
            "gold_daily_revenue": self.daily_revenue,
            "gold_customer_360": self.customer_360,
            "gold_product_performance": self.product_performance,
            "gold_funnel_analysis": self.funnel_analysis,
            "gold_fulfillment_health": self.fulfillment_health,
        }

    @cached_property
    def tables(self) -> dict[str, Callable[[], DataFrame]]:
        """Every stored table by name: bronze pairs, silver and gold, in report order."""
        out = {f.bronze: (lambda f=f: self.bronze(f)) for f in FEEDS}
        out.update({
            "silver_orders": self.silver_orders,
            "silver_customers": self.silver_customers,
            "silver_order_items": self.silver_order_items,
            "silver_products": self.silver_products,
            "silver_categories": self.silver_categories,
            "silver_clickstream": self.silver_clickstream,
            "silver_inventory": self.silver_inventory,
        })
        out.update({name: (lambda name=name: self.gold(name)) for name in GOLD})
        return out

    def published(self, name: str) -> DataFrame:
        """A table a transformation publishes, as readers see it."""
        if name == "silver_order_items_quarantined":
            return self.silver_order_items_quarantined()
        return self.tables[name]()


def publish_items(ws: Workspace) -> None:
    """Store the clean and the quarantined current items as tables of their own.

    The keys of the clean items, the products and the categories are checked first;
    if one is missing or repeated, ``KeysBroken`` is raised and nothing is published.
    """
    wh = StoredWarehouse(ws)
    items = wh.order_items_split()
    clean = items.filter(~F.col(FLAG)).drop(FLAG)
    mon.enforce_keys(mon.union_all([
        mon.key_check("silver_order_items", clean, "order_item_id"),
        mon.key_check("silver_products", wh.silver_products(), "product_id"),
        mon.key_check("silver_categories", wh.silver_categories(), "category_id"),
    ]))
    ws.publish(clean, "silver_order_items")
    ws.publish(items.filter(FLAG).drop(FLAG), "silver_order_items_quarantined")


def publish_gold(ws: Workspace, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Recompute the five gold marts from stored silver and overwrite them."""
    wh = StoredWarehouse(ws, as_of)
    run_together(lambda name=name, build=build: ws.publish(build(), name) for name, build in wh.builders.items())


def transform(ws: Workspace, as_of: dt.datetime = DEFAULT_AS_OF, buckets: int = DEFAULT_BUCKETS,
              run_id: str | None = None) -> None:
    """Bronze → silver → gold: merge changes, append logs, check keys, then overwrite the item tables and the marts."""
    run_id = run_id or uuid.uuid4().hex
    merge_keyed(ws, as_of, buckets, run_id)
    append_logs(ws, run_id)
    publish_items(ws)
    publish_gold(ws, as_of)


def published_counts(ws: Workspace, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """(table_name, row_count) of every table a transformation publishes; -1 when unreadable."""
    wh = StoredWarehouse(ws, as_of)

    def counted(name: str) -> DataFrame:
        return wh.published(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    parts = [(partial(counted, name), (name, -1)) for name in PUBLISHED]
    return monitor_queries.readable_rows(ws.spark, parts, "table_name string, row_count bigint")


def report(ws: Workspace, run_date: dt.date = DEFAULT_RUN_DATE, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run report over the stored tables: row counts, then quarantine rates."""
    wh = StoredWarehouse(ws, as_of)
    summary = monitor_queries.summary_rows(ws.spark, wh.tables, run_date)
    rates = monitor_queries.rate_rows(ws.spark, monitor_queries.quarantine_pairs(wh), run_date)
    return monitor_queries.report_rows(summary, rates)


def gate(ws: Workspace, run_date: dt.date, required: Sequence[str] = monitor_queries.ALL_FEEDS) -> DataFrame:
    """Report of the failed gate checks of the run date over the stored bronze tables (none: the gate passes)."""
    counts = mon.union_all([mon.bronze_day_counts(f.bronze, ws.bronze(f).filter(mon.lands_on(run_date)), run_date) for f in FEEDS])
    failures = mon.gate_failures(mon.gate_freshness(counts, required), mon.gate_quarantine_rate(counts))
    return mon.gate_report(failures, run_date, monitor_queries.ALL_FEEDS)


# ---- generations ------------------------------------------------------------------


class Platform:
    """A deployment folder holding generations of the warehouse.

    ``_live`` holds one empty marker per published generation, named by a rising
    sequence number and the generation; the highest marker is the live one.
    Publishing adds a marker, so nothing is ever overwritten or removed, and a
    reader always sees a whole generation.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, label: str = "platform"):
        self.spark = spark
        self.path = (path or new_workspace(spark, label)).rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._live = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_live")
        self._fs = self._live.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _markers(self) -> list[tuple[int, str]]:
        if not self._fs.exists(self._live):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self._live)]
        return sorted((int(n.split("-", 1)[0]), n.split("-", 1)[1]) for n in names)

    def live(self) -> Workspace | None:
        markers = self._markers()
        return Workspace(self.spark, f"{self.path}/{markers[-1][1]}") if markers else None

    def new_generation(self) -> Workspace:
        return Workspace(self.spark, f"{self.path}/gen-{uuid.uuid4().hex[:12]}")

    def publish(self, ws: Workspace) -> None:
        markers = self._markers()
        seq = markers[-1][0] + 1 if markers else 0
        name = ws.path.rsplit("/", 1)[1]
        marker = self._jvm.org.apache.hadoop.fs.Path(self._live, f"{seq:012d}-{name}")
        self._fs.create(marker, True).close()


# ---- jobs -------------------------------------------------------------------------


def end_of(run_date: dt.date) -> dt.datetime:
    return dt.datetime.combine(run_date + DAY, dt.time())


STAGES = ("ingest", "gate", "transform", "report")


def run_day(
    spark: SparkSession, root: str, platform: Platform, run_date: dt.date = DEFAULT_RUN_DATE,
    full_refresh: bool = False, as_of: dt.datetime = DEFAULT_AS_OF,
    required: Sequence[str] = monitor_queries.ALL_FEEDS, buckets: int = DEFAULT_BUCKETS,
) -> list[tuple[str, str]]:
    """One gated day: ingest, gate, transform and report; returns (stage, status) rows.

    Incremental runs work in the live generation (the first run creates it). A
    full refresh builds a new generation from every file landed by the end of
    the run date and publishes it only when the gate passed and the report was
    written. A stage that raises is ``failed`` (the error goes to the job log)
    and the stages after it are ``skipped``; a failed gate skips the
    transformation and the report, so silver and gold stay as they were.
    """
    run_id = uuid.uuid4().hex
    ws = None if full_refresh else platform.live()
    fresh = ws is None
    if fresh:
        ws = platform.new_generation()
        if not full_refresh:
            platform.publish(ws)
    status: dict[str, str] = {}

    def stage(name: str, work: Callable[[], bool]) -> None:
        if any(s != "succeeded" for s in status.values()):
            status[name] = "skipped"
            return
        try:
            status[name] = "succeeded" if work() else "failed"
        except Exception:
            log.exception("stage %s of the run of %s failed", name, run_date)
            status[name] = "failed"

    def write_report() -> bool:
        rows = report(ws, run_date, as_of).withColumn("run_date", F.lit(run_date))
        ws.write_batch(rows, ws.table_path("monitoring_run_report"), ["run_date"])
        written = ws.table("monitoring_run_report").filter(F.col("run_date") == F.lit(run_date))
        log.info("run report of %s\n%s", run_date, mon.format_report(written.collect()))  # a row for each table
        return True

    stage("ingest", lambda: ingest_days(ws, Landed(spark, root), end_of(run_date), run_id=run_id) is not None)
    stage("gate", lambda: mon.enforce_gate(gate(ws, run_date, required), run_date) is None)
    stage("transform", lambda: transform(ws, as_of, buckets, run_id) is None)
    stage("report", write_report)
    if full_refresh and status["report"] == "succeeded":
        platform.publish(ws)
    return [(name, status[name]) for name in STAGES]


STATUS_SCHEMA = "stage string, status string"


def daily_gated_run(
    spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE, full_refresh: bool = False,
    as_of: dt.datetime = DEFAULT_AS_OF, platform: Platform | None = None,
) -> DataFrame:
    """Run one day end to end in a deployment (a fresh one unless given); the stage statuses."""
    platform = platform or Platform(spark, label="daily-run")
    rows = run_day(spark, root, platform, run_date, full_refresh, as_of)
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def transformation_run(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ingest every landed file, transform bronze into silver and gold, and count what was published."""
    ws = Workspace(spark, label="transformation")
    run_id = uuid.uuid4().hex
    ingest_days(ws, Landed(spark, root), run_id=run_id)
    transform(ws, as_of, run_id=run_id)
    return published_counts(ws, as_of)
