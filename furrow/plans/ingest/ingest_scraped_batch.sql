WITH last_pages AS (
    SELECT * FROM (${page_cells})
    WHERE CAST(captured_at AS DATE) = DATE '2024-12-29'
    QUALIFY row_number() OVER (PARTITION BY district, commodity ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT obs_date, district, apmc_name, commodity,
    CASE WHEN status = 'ok' THEN body_rows[1][4] END AS modal_price_rs_qtl,
    CASE WHEN status = 'ok' THEN body_rows[1][7] END AS arrival_quantity_qtl,
    coalesce(temperature, 25) AS temperature_c, coalesce(humidity, 50) AS humidity_pct,
    coalesce(rainfall, 0) AS rainfall_mm, coalesce(is_fallback, true) AS is_fallback
FROM (${pending_keys})
LEFT JOIN last_pages USING (district, commodity)
LEFT JOIN (SELECT * FROM (${last_weather_calls}) WHERE feed = 'legacy') USING (district)
