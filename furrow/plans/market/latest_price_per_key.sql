SELECT district, commodity, obs_date, batch_id, apmc_name, modal_price_rs_qtl, arrival_quantity_qtl,
    CAST(max(day) OVER () - day AS INTEGER) AS age_days
FROM (${dated_observations})
WHERE modal_price_rs_qtl > 0
QUALIFY row_number() OVER (PARTITION BY district, commodity ORDER BY obs_date DESC, batch_id DESC, apmc_name) = 1
