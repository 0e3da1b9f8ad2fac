"""Structured Streaming ingestion of landing data into Bronze."""
