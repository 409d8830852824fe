"""Validated ingestion, baseball efficiency metrics and cloud cost analytics on Apache Spark."""
