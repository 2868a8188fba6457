WITH observations AS (SELECT *, '' AS batch_id, '' AS fit_group, true AS is_fitted FROM (${ingest_batch}))
SELECT * EXCLUDE (batch_id) FROM (${dataset_rows})
