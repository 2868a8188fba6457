"""Top-N selection and deduplication by key.

Spark optimizes a small limit on ``row_number`` into a ``WindowGroupLimit`` that also runs before the
shuffle. Each input task emits at most N rows per key, so no single task receives all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based row number in ``rank_no``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Rows that tie in ``order`` should be exact duplicates."""
    return top_per_key(rows, keys, order, 1).drop("rank_no")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by the ``by`` columns descending."""
    return first_per_key(rows, keys, [F.desc(col_name) for col_name in by])
