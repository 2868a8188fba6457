SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (outcome = 'ok') AS ok,
    count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
    count(*) FILTER (outcome = 'http_error') AS http_error,
    count(*) FILTER (outcome = 'no_response') AS no_response,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome <> 'ok') / count(*) AS fallback_rate,
    count(DISTINCT district) - count(DISTINCT district) FILTER (outcome = 'ok') AS districts_unserved
FROM (${weather_parse})
GROUP BY feed, hour_start
