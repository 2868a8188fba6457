SELECT *, count(*) OVER landings AS row_count, count(DISTINCT batch_id) OVER landings AS batch_count,
    count(DISTINCT modal_price_rs_qtl) OVER landings > 1 AS price_conflict
FROM market_obs
WINDOW landings AS (PARTITION BY obs_date, district, apmc_name, commodity)
QUALIFY row_number() OVER (landings ORDER BY batch_id) = 1
