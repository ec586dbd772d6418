"""Incremental ingestion of landed listening files with Structured Streaming."""
