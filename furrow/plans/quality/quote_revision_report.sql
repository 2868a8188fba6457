WITH keys AS (
    SELECT commodity,
        first(modal_price_rs_qtl ORDER BY received_at, quote_id) AS first_price,
        last(modal_price_rs_qtl ORDER BY received_at, quote_id) AS last_price,
        (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000000 AS wait_seconds
    FROM market_quotes
    WHERE modal_price_rs_qtl > 0
        AND quote_date IS NOT NULL AND district IS NOT NULL AND apmc_name IS NOT NULL AND commodity IS NOT NULL
    GROUP BY quote_date, district, apmc_name, commodity
)
SELECT commodity, count(*) AS key_count,
    count(*) FILTER (last_price <> first_price) AS revised_keys,
    count(*) FILTER (last_price > first_price) AS raised_keys,
    avg(abs(last_price / first_price - 1)) FILTER (last_price <> first_price) AS mean_change,
    max(wait_seconds) FILTER (last_price <> first_price) AS max_wait_seconds
FROM keys
GROUP BY commodity
