"""Ingest quotes, pages and weather responses into raw batches, and record their keys in a ledger."""
