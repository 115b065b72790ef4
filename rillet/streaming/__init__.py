"""Structured Streaming sinks, triggers and the idempotent upsert."""
