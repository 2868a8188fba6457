WITH centred AS (
    SELECT *, median(modal_price_rs_qtl::DOUBLE) OVER (PARTITION BY commodity, obs_date) AS median_price
    FROM (SELECT DISTINCT * FROM market_obs WHERE modal_price_rs_qtl > 0)
), scaled AS (
    SELECT *, median(abs(modal_price_rs_qtl - median_price)) OVER market AS mad, count(*) OVER market AS reports
    FROM centred
    WINDOW market AS (PARTITION BY commodity, obs_date)
)
SELECT batch_id, obs_date, district, apmc_name, commodity, modal_price_rs_qtl, median_price, mad,
    (modal_price_rs_qtl - median_price) / mad AS score
FROM scaled
WHERE reports >= 5 AND mad > 0 AND abs(modal_price_rs_qtl - median_price) > 5 * mad
