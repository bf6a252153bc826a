"""Structured Streaming jobs that keep results current as the ledger and request logs grow."""
