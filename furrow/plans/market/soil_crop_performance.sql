WITH observations AS (SELECT * FROM market_obs),
rated AS (
    SELECT *, CASE WHEN price_to_cost_ratio > 0 AND isfinite(price_to_cost_ratio) THEN price_to_cost_ratio END AS ratio
    FROM (${feature_rows})
)
SELECT grouping(soil_type, season, water_requirement)::INTEGER AS rolled_up, soil_type, season, water_requirement,
    count(*) AS row_count, count(DISTINCT district) AS district_count, count(ratio) AS rated_rows, avg(ratio) AS mean_ratio,
    avg((ratio >= 1)::INTEGER) AS break_even_share, avg(npk_ratio) AS mean_npk_ratio
FROM rated
GROUP BY CUBE (soil_type, season, water_requirement)
HAVING count(*) > 0
