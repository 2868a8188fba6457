SELECT CASE grouping(state_name, district) WHEN 0 THEN 'district' WHEN 1 THEN 'state' ELSE 'all' END AS rollup_level,
    commodity, obs_month, state_name, district, count(*) AS row_count, sum(arrival_quantity_qtl)::BIGINT AS total_arrival,
    min(modal_price_rs_qtl) AS low_price, max(modal_price_rs_qtl) AS high_price,
    sum(modal_price_rs_qtl::HUGEINT * arrival_quantity_qtl) / sum(arrival_quantity_qtl) AS weighted_price
FROM (SELECT *, left(obs_date, 7) AS obs_month FROM (${dated_observations}) LEFT JOIN target_districts USING (district))
WHERE modal_price_rs_qtl > 0 AND arrival_quantity_qtl > 0
GROUP BY commodity, obs_month, ROLLUP (state_name, district)
