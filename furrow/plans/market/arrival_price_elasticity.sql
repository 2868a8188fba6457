WITH centred AS (
    SELECT district, apmc_name, commodity,
        ln(arrival_quantity_qtl) - avg(ln(arrival_quantity_qtl)) OVER series AS x,
        ln(modal_price_rs_qtl) - avg(ln(modal_price_rs_qtl)) OVER series AS y
    FROM market_obs
    WHERE modal_price_rs_qtl > 0 AND arrival_quantity_qtl > 0
    WINDOW series AS (PARTITION BY district, apmc_name, commodity)
    QUALIFY count(DISTINCT arrival_quantity_qtl) OVER series >= 2
)
SELECT commodity, count(DISTINCT (district, apmc_name)) AS series_count, count(*) AS row_count,
    sum(x * y) / sum(x * x) AS elasticity
FROM centred
GROUP BY commodity
