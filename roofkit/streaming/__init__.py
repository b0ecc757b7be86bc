"""Continuous ingestion of landed site-model files with Structured Streaming."""
