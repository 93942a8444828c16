"""Structured Streaming forms of the request and ledger jobs."""
