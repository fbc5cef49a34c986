"""Sinks: append-only record folders or topics, keyed upsert records, quarantine folders."""
