WITH RECURSIVE series AS (
    SELECT district, apmc_name, commodity, obs_date, modal_price_rs_qtl::DOUBLE AS price,
        row_number() OVER (PARTITION BY district, apmc_name, commodity ORDER BY obs_date) AS step
    FROM (${last_prices})
), smoothed AS (
    SELECT district, apmc_name, commodity, obs_date, step, price AS level, 0::DOUBLE AS trend FROM series WHERE step = 1
    UNION ALL
    SELECT series.district, series.apmc_name, series.commodity, series.obs_date, series.step,
        5e-1 * price + 5e-1 * (level + trend), 1e-1 * (5e-1 * price + 5e-1 * (level + trend) - level) + 9e-1 * trend
    FROM smoothed JOIN series ON series.district = smoothed.district AND series.apmc_name = smoothed.apmc_name
        AND series.commodity = smoothed.commodity AND series.step = smoothed.step + 1
)
SELECT district, apmc_name, commodity, obs_date AS last_obs_date, step AS point_count, level AS smoothed_level,
    level + trend AS next_price
FROM smoothed
QUALIFY step = max(step) OVER (PARTITION BY district, apmc_name, commodity)
