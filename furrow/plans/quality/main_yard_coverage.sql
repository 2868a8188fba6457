WITH yards AS (
    SELECT district, commodity, obs_date, apmc_name = district || '-Market-Yard' AS is_main,
        modal_price_rs_qtl AS price, arrival_quantity_qtl::DOUBLE AS arrival
    FROM market_obs
    WHERE modal_price_rs_qtl > 0 AND district IN (SELECT district FROM target_districts)
    QUALIFY row_number() OVER (PARTITION BY obs_date, district, apmc_name, commodity ORDER BY batch_id DESC) = 1
), days AS (
    SELECT district, commodity, sum(arrival) AS all_arrival, sum(arrival) FILTER (is_main) AS main_arrival,
        max(price) FILTER (is_main) AS main_price,
        sum(price * arrival) FILTER (NOT is_main) / sum(arrival) FILTER (NOT is_main) AS other_price
    FROM yards
    WHERE arrival > 0
    GROUP BY district, commodity, obs_date
)
SELECT district, commodity, count(*) AS dates_traded, count(*) - count(main_price) AS dates_missed,
    count(main_price / other_price) AS dates_compared,
    coalesce(sum(main_arrival), 0) / sum(all_arrival) AS arrival_share,
    exp(avg(ln(main_price / other_price))) AS price_ratio
FROM days
GROUP BY district, commodity
