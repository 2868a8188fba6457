WITH observations AS (SELECT * FROM market_obs),
long AS (
    SELECT batch_id,
        unnest(['NPK_Ratio', 'Temp_Humidity_Index', 'Rainfall_pH_Interaction', 'Price_to_Cost_Ratio']) AS feature,
        unnest([npk_ratio, temp_humidity_index, rainfall_ph_interaction, price_to_cost_ratio]) AS raw_value
    FROM (${feature_rows})
)
SELECT batch_id, feature, count(*) AS row_count, count(*) - count(usable) AS missing_count,
    count(*) FILTER (usable = 0) AS zero_count, min(usable) AS min_value, max(usable) AS max_value,
    avg(usable) AS mean_value, stddev_samp(usable) AS stddev_value
FROM (SELECT *, CASE WHEN isfinite(raw_value) THEN raw_value END AS usable FROM long)
GROUP BY batch_id, feature
