WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM (SELECT DISTINCT * FROM weather_responses)
), members AS (
    SELECT *, list_transform(
        CASE WHEN feed = 'primary'
            THEN [body -> '$.main.temp', body -> '$.main.humidity', body -> '$.rain."1h"']
            ELSE [body -> '$.current.temp_c', body -> '$.current.humidity', body -> '$.current.precip_mm']
        END, lambda member: nullif(CAST(member AS VARCHAR), 'null')) AS found
    FROM bodies
), judged AS (
    SELECT *, CASE
        WHEN status_code IS NULL THEN 'no_response'
        WHEN status_code = 429 THEN 'rate_limited'
        WHEN status_code <> 200 THEN 'http_error'
        WHEN body IS NULL THEN 'malformed'
        WHEN feed = 'primary' AND (found[1] IS NULL OR found[2] IS NULL) THEN 'malformed'
        WHEN len(list_filter(found, lambda member: NOT regexp_full_match(member, '-?[0-9].*|"-?[0-9]+(\.[0-9]+)?"'))) > 0
            THEN 'malformed'
        ELSE 'ok' END AS outcome
    FROM members
)
SELECT response_id, fetched_at, district, feed, outcome,
    coalesce(CASE WHEN outcome = 'ok' THEN TRY_CAST(trim(found[1], '"') AS DOUBLE) END, 25) AS temperature,
    coalesce(CASE WHEN outcome = 'ok' THEN TRY_CAST(trim(found[2], '"') AS DOUBLE) END, 50) AS humidity,
    coalesce(CASE WHEN outcome = 'ok' THEN TRY_CAST(trim(found[3], '"') AS DOUBLE) END, 0) AS rainfall,
    outcome <> 'ok' AS is_fallback
FROM judged
