WITH latest AS (
    SELECT * FROM (${weather_parse}) WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT district, response_id, fetched_at,
    coalesce(round(temperature::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE, 25) AS temperature,
    coalesce(round(humidity::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE, 50) AS humidity,
    coalesce(round(rainfall::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE, 0) AS rainfall,
    response_id IS NULL AS is_fallback
FROM target_districts LEFT JOIN latest USING (district)
