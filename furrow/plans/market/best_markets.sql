SELECT state_name, commodity, obs_date,
    (row_number() OVER (market ORDER BY modal_price_rs_qtl DESC, district, apmc_name))::INTEGER AS rank_no,
    district, apmc_name, modal_price_rs_qtl, count(*) OVER market AS yard_count,
    modal_price_rs_qtl / avg(modal_price_rs_qtl) OVER market AS premium_ratio
FROM (${last_prices}) JOIN target_districts USING (district)
WHERE state_name IS NOT NULL
WINDOW market AS (PARTITION BY state_name, commodity, obs_date)
QUALIFY rank_no <= 3
