SELECT district, CAST(fetched_at AS DATE) AS weather_date, count(*) AS calls,
    count(*) FILTER (NOT is_fallback) AS readings,
    min(temperature) FILTER (NOT is_fallback) AS min_temperature,
    max(temperature) FILTER (NOT is_fallback) AS max_temperature,
    avg(temperature) FILTER (NOT is_fallback) AS mean_temperature,
    avg(humidity) FILTER (NOT is_fallback) AS mean_humidity,
    max(rainfall) FILTER (NOT is_fallback) AS max_rainfall,
    max((18e-1 * temperature + 32) - (55e-2 - 55e-4 * humidity) * (18e-1 * temperature - 26)) FILTER (NOT is_fallback)
        AS peak_index
FROM (${weather_parse})
GROUP BY district, weather_date
