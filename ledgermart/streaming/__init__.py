"""Structured Streaming jobs over ledger landings."""
