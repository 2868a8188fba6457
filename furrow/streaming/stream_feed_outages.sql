WITH failed_calls AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY feed, district ORDER BY fetched_at) + INTERVAL 6 HOUR AS starts
    FROM (SELECT DISTINCT * FROM weather_responses WHERE status_code IS DISTINCT FROM 200)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY feed, district ORDER BY fetched_at) AS episode FROM failed_calls
)
SELECT feed, district, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at, count(*) AS failures,
    count(*) FILTER (status_code = 429) AS rate_limited
FROM numbered
GROUP BY feed, district, episode
