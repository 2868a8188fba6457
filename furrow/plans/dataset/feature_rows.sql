-- Lookups, imputation and features for the rows of a relation named observations.
SELECT *,
    n / (p + k + 1e-2) AS npk_ratio,
    (18e-1 * temperature + 32) - (55e-2 - 55e-4 * humidity) * (18e-1 * temperature - 26) AS temp_humidity_index,
    rainfall * ph AS rainfall_ph_interaction,
    CASE WHEN typical_costs_rs_per_ha > 0
        THEN average_yield_tons_per_ha * 10 * modal_price_rs_qtl / typical_costs_rs_per_ha ELSE 0
    END AS price_to_cost_ratio
FROM (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(rainfall) THEN rainfall ELSE 0 END AS rainfall,
        coalesce(typical_costs_rs_per_ha, 0) AS typical_costs_rs_per_ha,
        CASE WHEN NOT isnan(average_yield_tons_per_ha) THEN average_yield_tons_per_ha ELSE 0 END
            AS average_yield_tons_per_ha)
    FROM observations LEFT JOIN soil_lookup USING (district) LEFT JOIN crop_metadata USING (commodity)
)
