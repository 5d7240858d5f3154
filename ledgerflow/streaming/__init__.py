"""Structured Streaming jobs: incremental archive ingestion and streaming
consolidation of ledger lines."""
