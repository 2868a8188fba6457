SELECT district, apmc_name, commodity, obs_date, modal_price_rs_qtl,
    lag(modal_price_rs_qtl) OVER series AS previous_price,
    CAST(day - lag(day) OVER series AS INTEGER) AS days_since_previous,
    modal_price_rs_qtl / lag(modal_price_rs_qtl) OVER series AS price_ratio,
    count(*) OVER recent AS window_rows, avg(modal_price_rs_qtl) OVER recent AS window_mean,
    min(modal_price_rs_qtl) OVER recent AS window_low, max(modal_price_rs_qtl) OVER recent AS window_high
FROM (${last_prices}) JOIN (SELECT DISTINCT obs_date, day FROM (${dated_observations})) USING (obs_date)
WINDOW series AS (PARTITION BY district, apmc_name, commodity ORDER BY day),
    recent AS (PARTITION BY district, apmc_name, commodity ORDER BY day RANGE INTERVAL 27 DAY PRECEDING)
