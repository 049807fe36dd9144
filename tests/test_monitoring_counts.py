"""Monitoring queries without a single SQL statement of their result, checked
against the queries they summarise."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cobbler.plans import bronze_queries, monitor_queries, silver_queries, stream_queries
from cobbler.sources.feeds import FEEDS

BRONZE = {
    "bronze_orders": bronze_queries.bronze_orders_quality,
    "bronze_order_items": bronze_queries.bronze_order_items_quality,
    "bronze_customers": bronze_queries.bronze_customers_quality,
    "bronze_products": bronze_queries.bronze_products_quality,
    "bronze_categories": bronze_queries.bronze_categories_quality,
    "bronze_clickstream": bronze_queries.bronze_clickstream_quality,
    "bronze_inventory": bronze_queries.bronze_inventory_quality,
}


def test_quarantine_counts_equal_flagged_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.source: r.quarantined_count for r in monitor_queries.quarantine_counts(spark, root).collect()}
    want = {name: fn(spark, root).filter("is_quarantined").count() for name, fn in BRONZE.items()}
    want["silver_order_items"] = silver_queries.line_total_quarantine(spark, root).filter("is_quarantined").count()
    assert got == want


def test_referential_integrity_sums_orphan_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    counts = monitor_queries.referential_integrity(spark, root)
    assert counts.count() == 8
    got = {r.relationship: r.orphaned_count for r in counts.collect()}
    listed = Counter()
    for r in monitor_queries.orphan_rows(spark, root).collect():
        listed[r.relationship] += r.orphan_rows
    assert got == {name: listed.get(name, 0) for name in got}


def test_run_report_is_summary_then_rates(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = monitor_queries.run_report(spark, root).collect()
    summary = monitor_queries.run_summary(spark, root).collect()
    rates = monitor_queries.quarantine_rates(spark, root).collect()
    assert len(report) == len(summary) + len(rates) == 27
    for row, s in zip(report, summary):
        assert (row.section, row.table_name, row.total_rows, row.run_date_rows) == tuple(s)
        assert row.quarantined_rows is None and row.rate is None
    for row, q in zip(report[len(summary):], rates):
        assert row.section == f"quarantine_{q.scope}" or row.section.startswith("quarantine_")
        assert (row.table_name, row.quarantined_rows, row.total_rows) == (q.table_name, q.quarantined_rows, q.total_rows)


def test_quality_log_counts_every_bronze_rule(spark, data_dir):
    root = f"{data_dir}/odd"
    log = stream_queries.quality_event_log(spark, root)
    bronze = {f.bronze for f in FEEDS}
    got = {
        (r.dataset, r.rule_name): (r.p, r.f)
        for r in log.filter(F.col("dataset").isin(*bronze))
        .groupBy("dataset", "rule_name")
        .agg(F.sum("passed_records").alias("p"), F.sum("failed_records").alias("f"))
        .collect()
    }
    want = {
        (r.dataset, r.rule_name): (r.passed_records, r.failed_records)
        for r in bronze_queries.bronze_rule_metrics(spark, root).collect()
    }
    assert got == want
