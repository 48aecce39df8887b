"""Structured Streaming jobs that keep report figures current as ledger rows land."""
