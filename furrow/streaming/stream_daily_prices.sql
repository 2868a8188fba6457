SELECT quote_date, commodity, count(*) AS quote_count,
    count(*) FILTER (CAST(received_at AS DATE) > quote_date) AS late_count,
    sum(arrival_quantity_qtl)::BIGINT AS total_arrival,
    min(modal_price_rs_qtl) AS low_price, max(modal_price_rs_qtl) AS high_price,
    sum(modal_price_rs_qtl::HUGEINT * arrival_quantity_qtl) / sum(arrival_quantity_qtl) AS weighted_price
FROM (SELECT DISTINCT * FROM market_quotes)
WHERE quote_date IS NOT NULL AND commodity IS NOT NULL AND modal_price_rs_qtl > 0 AND arrival_quantity_qtl > 0
GROUP BY quote_date, commodity
