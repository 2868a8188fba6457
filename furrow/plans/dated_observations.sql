-- Observations whose obs_date is a valid date, with that date and the Sunday that starts its week.
SELECT *, day - CAST(dayofweek(day) AS INTEGER) AS week_start
FROM (
    SELECT *, TRY_CAST(obs_date AS DATE) AS day
    FROM market_obs
    WHERE regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND obs_date >= '0001'
)
WHERE day IS NOT NULL
