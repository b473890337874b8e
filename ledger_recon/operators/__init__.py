"""Reusable DataFrame operators: line normalisation, matching and deduplication."""
