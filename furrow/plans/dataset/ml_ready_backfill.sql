WITH observations AS (SELECT *, batch_id AS fit_group, true AS is_fitted FROM market_obs)
SELECT * FROM (${dataset_rows})
