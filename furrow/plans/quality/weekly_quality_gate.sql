WITH landed AS (
    SELECT *, landed_on - CAST(dayofweek(landed_on) AS INTEGER) AS week_start
    FROM (
        SELECT *, CAST(try_strptime(left(batch_id, 8), '%Y%m%d') AS DATE) AS landed_on
        FROM market_obs WHERE regexp_matches(batch_id, '^[0-9]{8}')
    )
    WHERE landed_on IS NOT NULL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM landed
)
SELECT week_start, count(DISTINCT batch_id) AS batch_count, count(batch_id) AS row_count,
    count(DISTINCT (obs_date, district, apmc_name, commodity)) FILTER (batch_id IS NOT NULL) AS key_count,
    count(batch_id) FILTER (coalesce(modal_price_rs_qtl, 0) <= 0) AS unpriced_rows,
    count(*) FILTER (regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(obs_date AS DATE) < week_start)
        AS late_rows,
    count(batch_id) > 0 AS passed
FROM calendar LEFT JOIN landed USING (week_start)
GROUP BY week_start
