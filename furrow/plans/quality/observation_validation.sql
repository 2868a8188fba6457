SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN obs_date NOT IN (SELECT obs_date FROM (${dated_observations})) THEN 'bad_date' END,
        CASE WHEN '' IN (trim(district, ' '), trim(apmc_name, ' '), trim(commodity, ' ')) THEN 'blank_key' END,
        CASE WHEN modal_price_rs_qtl IS NULL THEN 'no_price' END,
        CASE WHEN min_price_rs_qtl <= 0 OR max_price_rs_qtl <= 0 OR modal_price_rs_qtl <= 0 THEN 'bad_price' END,
        CASE WHEN min_price_rs_qtl > max_price_rs_qtl OR modal_price_rs_qtl < min_price_rs_qtl
            OR modal_price_rs_qtl > max_price_rs_qtl THEN 'price_order' END,
        CASE WHEN arrival_quantity_qtl < 0 THEN 'bad_arrival' END,
        CASE WHEN (NOT isnan(temperature) AND temperature NOT BETWEEN -50 AND 60)
            OR (NOT isnan(humidity) AND humidity NOT BETWEEN 0 AND 100) OR rainfall < 0 THEN 'bad_weather' END
    ) AS reasons
    FROM market_obs
)
WHERE reasons <> ''
