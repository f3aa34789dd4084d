"""Structured Streaming versions of report ingestion, KPI upkeep and anomaly alerts."""
