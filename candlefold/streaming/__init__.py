"""Incremental ingestion of quote files as they arrive."""
