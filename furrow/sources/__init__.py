"""Data sources and sinks: input tables, raw batches, the ledger and flat files."""
