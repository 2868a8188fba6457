-- The raw rows for the keys in a relation named wanted, from the default run date's quotes and weather.
WITH last_quotes AS (
    SELECT * FROM market_quotes
    WHERE quote_date = DATE '2024-12-29'
    QUALIFY row_number() OVER (PARTITION BY district, apmc_name, commodity ORDER BY received_at DESC, quote_id DESC) = 1
)
SELECT obs_date, district, apmc_name, commodity,
    arrival_quantity_qtl, min_price_rs_qtl, max_price_rs_qtl, modal_price_rs_qtl,
    coalesce(temperature, 25) AS temperature, coalesce(humidity, 50) AS humidity, coalesce(rainfall, 0) AS rainfall,
    coalesce(is_fallback, true) AS is_fallback
FROM wanted
LEFT JOIN last_quotes USING (district, apmc_name, commodity)
LEFT JOIN (SELECT * FROM (${last_weather_calls}) WHERE feed = 'primary') USING (district)
