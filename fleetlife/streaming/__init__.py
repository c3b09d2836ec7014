"""Incremental versions of the ingest and rolling-feature jobs (Structured Streaming)."""
