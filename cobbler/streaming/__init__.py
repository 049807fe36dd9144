"""Structured Streaming flows: incremental ingestion, appends, alerts and merges."""
