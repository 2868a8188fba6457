WITH days AS (
    SELECT district, obs_date,
        avg(temperature) FILTER (isfinite(temperature)) AS day_temperature,
        avg(humidity) FILTER (isfinite(humidity)) AS day_humidity,
        avg(rainfall) FILTER (isfinite(rainfall)) AS day_rainfall
    FROM market_obs
    GROUP BY ALL
), carried AS (
    SELECT *,
        lag(day_temperature IGNORE NULLS) OVER dates AS old_temperature,
        lag(day_humidity IGNORE NULLS) OVER dates AS old_humidity,
        lag(day_rainfall IGNORE NULLS) OVER dates AS old_rainfall
    FROM days
    WINDOW dates AS (PARTITION BY district ORDER BY obs_date)
)
SELECT batch_id, obs_date, district, apmc_name, commodity,
    CASE WHEN isfinite(own.temperature) THEN own.temperature ELSE coalesce(day_temperature, old_temperature, 25) END
        AS temperature,
    CASE WHEN isfinite(own.humidity) THEN own.humidity ELSE coalesce(day_humidity, old_humidity, 50) END AS humidity,
    CASE WHEN isfinite(own.rainfall) THEN own.rainfall ELSE coalesce(day_rainfall, old_rainfall, 0) END AS rainfall,
    CASE WHEN isfinite(own.temperature) THEN 'observed' WHEN day_temperature IS NOT NULL THEN 'same_day'
        WHEN old_temperature IS NOT NULL THEN 'carried' ELSE 'default' END AS temperature_source,
    CASE WHEN isfinite(own.humidity) THEN 'observed' WHEN day_humidity IS NOT NULL THEN 'same_day'
        WHEN old_humidity IS NOT NULL THEN 'carried' ELSE 'default' END AS humidity_source,
    CASE WHEN isfinite(own.rainfall) THEN 'observed' WHEN day_rainfall IS NOT NULL THEN 'same_day'
        WHEN old_rainfall IS NOT NULL THEN 'carried' ELSE 'default' END AS rainfall_source
FROM market_obs AS own JOIN carried USING (district, obs_date)
