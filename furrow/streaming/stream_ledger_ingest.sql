WITH quotes AS (SELECT *, strftime(quote_date, '%Y-%m-%d') AS date_scraped FROM market_quotes)
SELECT date_scraped AS obs_date, district, coalesce(apmc_name, district || '-Market-Yard') AS apmc_name, commodity,
    quote_id, arrival_quantity_qtl, min_price_rs_qtl, max_price_rs_qtl, modal_price_rs_qtl
FROM quotes ANTI JOIN extraction_log USING (date_scraped, district, commodity)
WHERE quote_date IS NOT NULL AND district IS NOT NULL AND commodity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY quote_date, district, commodity ORDER BY received_at, quote_id) = 1
