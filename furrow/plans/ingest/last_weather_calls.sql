-- Each district's last call to each feed on the default run date.
SELECT * FROM (${weather_parse})
WHERE CAST(fetched_at AS DATE) = DATE '2024-12-29'
QUALIFY row_number() OVER (PARTITION BY feed, district ORDER BY fetched_at DESC, response_id DESC) = 1
