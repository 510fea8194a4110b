"""Structured Streaming jobs over the event topic, with idempotent batch-keyed sinks."""
