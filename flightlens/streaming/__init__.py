"""Structured Streaming ingestion of landed poll responses into the stored tables."""
