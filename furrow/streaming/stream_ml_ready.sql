WITH observations AS (SELECT *, '' AS fit_group, batch_id < '20240101' AS is_fitted FROM market_obs)
SELECT * FROM (${dataset_rows})
