WITH calls AS (
    SELECT *, CAST(fetched_at AS DATE) AS weather_date FROM (${weather_parse})
),
last_primary AS (
    SELECT district, weather_date, outcome FROM calls WHERE feed = 'primary'
    QUALIFY row_number() OVER (PARTITION BY district, weather_date ORDER BY fetched_at DESC, response_id DESC) = 1
),
last_reading AS (
    SELECT * EXCLUDE (outcome, is_fallback) FROM calls WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY district, weather_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT district, weather_date, coalesce(outcome, 'not_called') AS cause,
    fetched_at, response_id, feed, temperature, humidity, rainfall
FROM (SELECT district, weather_date FROM target_districts, (SELECT DISTINCT weather_date FROM calls))
LEFT JOIN last_primary USING (district, weather_date)
LEFT JOIN last_reading USING (district, weather_date)
WHERE outcome IS DISTINCT FROM 'ok'
