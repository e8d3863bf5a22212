"""Incremental ingestion with Structured Streaming: raw files to bronze
tables, bronze to silver, and stateful jobs over the daily stream."""
