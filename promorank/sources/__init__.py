"""Typed scans, ingestion, integrity checks and sinks."""
