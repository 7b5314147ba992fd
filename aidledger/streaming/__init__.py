"""Structured Streaming jobs: keyed ingest, audits, quarantines and running totals."""
