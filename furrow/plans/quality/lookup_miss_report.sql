WITH checked AS (
    SELECT 'soil' AS lookup, district AS lookup_key, batch_id, CASE
        WHEN soil_lookup.district IS NULL THEN 'missing'
        WHEN n IS NULL OR p IS NULL OR k IS NULL OR ph IS NULL OR isnan(ph) THEN 'incomplete' END AS problem
    FROM market_obs LEFT JOIN soil_lookup USING (district)
    UNION ALL
    SELECT 'crop', commodity, batch_id, CASE
        WHEN crop_metadata.commodity IS NULL THEN 'missing'
        WHEN coalesce(typical_costs_rs_per_ha, 0) <= 0 OR coalesce(average_yield_tons_per_ha, 0) <= 0
            OR isnan(average_yield_tons_per_ha) THEN 'incomplete' END
    FROM market_obs LEFT JOIN crop_metadata USING (commodity)
)
SELECT lookup, lookup_key, problem, count(*) AS row_count, count(*) / (SELECT count(*) FROM market_obs) AS row_share,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM checked
WHERE problem IS NOT NULL
GROUP BY lookup, lookup_key, problem
