"""Structured Streaming: continuous ingest of landed polls and upkeep of the current table."""
