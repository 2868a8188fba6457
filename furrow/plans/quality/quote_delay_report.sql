WITH keys AS (
    SELECT min(CAST(received_at AS DATE) - quote_date)::INTEGER AS days_late
    FROM market_quotes
    WHERE district IS NOT NULL AND commodity IS NOT NULL AND CAST(received_at AS DATE) >= quote_date
    GROUP BY quote_date, district, commodity
)
SELECT days_late, key_count,
    (SELECT count(*) FROM keys WHERE keys.days_late > delays.days_late) AS keys_lost,
    (SELECT avg((keys.days_late > delays.days_late)::INTEGER) FROM keys) AS share_lost
FROM (SELECT days_late, count(*) AS key_count FROM keys GROUP BY days_late) AS delays
