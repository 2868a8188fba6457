WITH observations AS (
    SELECT *, '' AS fit_group, true AS is_fitted
    FROM (
        SELECT *, false AS is_legacy FROM market_obs
        UNION ALL BY NAME
        SELECT *, true AS is_legacy FROM (${legacy_conform})
    )
    QUALIFY row_number() OVER (PARTITION BY obs_date, district, apmc_name, commodity ORDER BY batch_id, is_legacy) = 1
)
SELECT * EXCLUDE (batch_id) FROM (${dataset_rows})
