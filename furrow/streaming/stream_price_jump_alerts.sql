SELECT quote_id, received_at, district, apmc_name, commodity, modal_price_rs_qtl,
    lag(quote_id) OVER series AS previous_quote_id, lag(modal_price_rs_qtl) OVER series AS previous_price,
    modal_price_rs_qtl / lag(modal_price_rs_qtl) OVER series AS price_ratio
FROM (SELECT DISTINCT * FROM market_quotes)
WHERE district IS NOT NULL AND apmc_name IS NOT NULL AND commodity IS NOT NULL AND modal_price_rs_qtl > 0
WINDOW series AS (PARTITION BY district, apmc_name, commodity ORDER BY received_at, quote_id)
QUALIFY 4 * abs(modal_price_rs_qtl::HUGEINT - previous_price) >= previous_price
