"""Structured Streaming jobs that keep the ledger current as commands arrive."""
