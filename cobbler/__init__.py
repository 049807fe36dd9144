"""cobbler: a Spark-native retail data platform.

It turns the landed feeds of an online footwear retailer (three change-data-capture
feeds, three CSV exports, a clickstream and a pipeline event log) into checked bronze
tables, full-history and current-state silver tables, five gold marts and a set of
monitoring views. Every step is a DataFrame transformation, so Catalyst plans it and
the work scales with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
