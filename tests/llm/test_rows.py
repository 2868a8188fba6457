"""Tests for materializing intermediate results of long-running jobs."""

import pyarrow as pa
from pyspark.sql import functions as F

from furrow.llm.rows import store

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_store_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes], "rows": [len(batch)]})

    original_limit = spark.conf.get(MAX_BATCH_BYTES_CONF)
    texts_df = spark.range(0, 200, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    )
    max_batch_bytes, row_count = (
        store(texts_df.mapInArrow(get_batch_sizes, "bytes long, rows long"))
        .agg(F.max("bytes"), F.sum("rows"))
        .first()
    )
    assert row_count == 200
    assert max_batch_bytes < 5 << 20
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == original_limit
