WITH rated AS (
    SELECT district, season, commodity, typical_costs_rs_per_ha AS cost, count(*) AS row_count,
        avg(modal_price_rs_qtl) AS mean_price, average_yield_tons_per_ha * 10 * avg(modal_price_rs_qtl) AS revenue_per_ha
    FROM market_obs JOIN crop_metadata USING (commodity)
    WHERE modal_price_rs_qtl > 0 AND season IS NOT NULL AND typical_costs_rs_per_ha > 0
        AND average_yield_tons_per_ha > 0 AND isfinite(average_yield_tons_per_ha)
    GROUP BY district, season, commodity, typical_costs_rs_per_ha, average_yield_tons_per_ha
)
SELECT district, season,
    (row_number() OVER (PARTITION BY district, season ORDER BY revenue_per_ha / cost DESC, commodity))::INTEGER AS rank_no,
    commodity, row_count, mean_price, revenue_per_ha, revenue_per_ha - cost AS margin_per_ha,
    revenue_per_ha / cost AS price_to_cost_ratio
FROM rated
QUALIFY rank_no <= 3
