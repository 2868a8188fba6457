WITH landings AS (
    SELECT obs_date, district, apmc_name, commodity, is_legacy,
        CASE WHEN modal_price_rs_qtl > 0 THEN modal_price_rs_qtl END AS price,
        CASE WHEN isfinite(temperature) THEN temperature END AS celsius
    FROM (
        SELECT *, false AS is_legacy FROM market_obs
        UNION ALL BY NAME
        SELECT *, true AS is_legacy FROM (${legacy_conform})
    )
    QUALIFY row_number() OVER (PARTITION BY obs_date, district, apmc_name, commodity, is_legacy ORDER BY batch_id) = 1
)
SELECT commodity, count(*) AS shared_keys, count(scraped.price + quoted.price) AS both_priced,
    count(*) FILTER (scraped.price = quoted.price) AS equal_prices,
    geomean(scraped.price / quoted.price) AS price_ratio,
    avg(abs(ln(scraped.price / quoted.price))) AS mean_log_gap,
    avg(scraped.celsius - quoted.celsius) AS temperature_bias
FROM (SELECT * FROM landings WHERE is_legacy) AS scraped
JOIN (SELECT * FROM landings WHERE NOT is_legacy) AS quoted USING (obs_date, district, apmc_name, commodity)
GROUP BY ALL
