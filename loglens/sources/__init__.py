"""Readers and writers: raw logs, lookups, the event topic, archives and stored tables."""
