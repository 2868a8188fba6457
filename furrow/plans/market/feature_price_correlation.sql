WITH observations AS (SELECT * FROM market_obs WHERE modal_price_rs_qtl > 0),
long AS (
    SELECT commodity, modal_price_rs_qtl AS price,
        unnest(['N', 'P', 'K', 'ph', 'temperature', 'humidity', 'rainfall',
            'NPK_Ratio', 'Temp_Humidity_Index', 'Rainfall_pH_Interaction']) AS feature,
        unnest([n, p, k, ph, temperature, humidity, rainfall,
            npk_ratio, temp_humidity_index, rainfall_ph_interaction]) AS raw_value
    FROM (${feature_rows})
)
SELECT commodity, feature, count(usable) AS pair_count,
    CASE WHEN count(usable) >= 3 AND count(DISTINCT usable) > 1 AND count(DISTINCT price) FILTER (usable IS NOT NULL) > 1
        THEN corr(price, usable) END AS correlation
FROM (SELECT *, CASE WHEN isfinite(raw_value) THEN raw_value END AS usable FROM long)
GROUP BY commodity, feature
