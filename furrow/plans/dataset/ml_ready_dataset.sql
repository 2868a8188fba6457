WITH observations AS (
    SELECT *, '' AS fit_group, true AS is_fitted FROM market_obs
    WHERE batch_id = (SELECT max(batch_id) FROM market_obs)
)
SELECT * EXCLUDE (batch_id) FROM (${dataset_rows})
