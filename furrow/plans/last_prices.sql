-- Each observation's positive modal price, as it landed last.
SELECT district, apmc_name, commodity, obs_date, modal_price_rs_qtl
FROM market_obs
WHERE modal_price_rs_qtl > 0
QUALIFY row_number() OVER (PARTITION BY obs_date, district, apmc_name, commodity ORDER BY batch_id DESC) = 1
