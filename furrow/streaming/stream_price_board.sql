SELECT district, apmc_name, commodity, quote_date, received_at, quote_id,
    arrival_quantity_qtl, min_price_rs_qtl, max_price_rs_qtl, modal_price_rs_qtl
FROM market_quotes
WHERE district IS NOT NULL AND apmc_name IS NOT NULL AND commodity IS NOT NULL AND modal_price_rs_qtl > 0
    AND quote_date <= CAST(received_at AS DATE)
QUALIFY row_number() OVER (
    PARTITION BY district, apmc_name, commodity ORDER BY quote_date DESC, received_at DESC, quote_id DESC) = 1
