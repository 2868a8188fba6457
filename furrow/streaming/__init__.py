"""Structured Streaming jobs that update tables as quotes, weather and raw batches arrive.

Most of these jobs must keep all late-arriving rows and emit incomplete days and episodes, which rules out
watermarks. To avoid unbounded state store growth, they keep their state in Parquet tables and
read only the partitions affected by each micro-batch.
"""
