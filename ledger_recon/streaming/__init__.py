"""Structured Streaming jobs: landing, incremental reconciliation and monitoring."""
