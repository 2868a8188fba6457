SELECT *, CAST(1 AS BIGINT) AS times_landed, CAST(1 AS BIGINT) AS times_logged FROM (${ingest_batch})
