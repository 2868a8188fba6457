-- batch_id and the 32 columns for the rows of a relation named observations. Codes are fitted
-- within each of its fit_group values, on the rows where is_fitted is true.
WITH features AS (${feature_rows}),
codes AS (
    SELECT fit_group, column_name, label,
        row_number() OVER (PARTITION BY fit_group, column_name ORDER BY count(*) DESC, label) - 1 AS code
    FROM (SELECT * FROM features WHERE is_fitted)
        UNPIVOT (label FOR column_name IN (soil_type, water_requirement, season, export_potential, district, commodity))
    GROUP BY fit_group, column_name, label
),
sizes AS (
    SELECT fit_group, histogram(column_name) AS labels FROM codes GROUP BY fit_group
)
SELECT batch_id, n AS N, p AS P, k AS K, temperature, humidity, ph, rainfall, commodity AS Commodity, season AS Season,
    district AS District, apmc_name AS APMC_Name, obs_date AS "Date", soil_type AS Soil_Type,
    water_requirement AS Water_Requirement, modal_price_rs_qtl AS Modal_Price_Rs_Qtl,
    min_price_rs_qtl AS Min_Price_Rs_Qtl, max_price_rs_qtl AS Max_Price_Rs_Qtl,
    arrival_quantity_qtl AS Arrival_Quantity_Qtl, typical_costs_rs_per_ha AS Typical_Costs_Rs_per_Ha,
    export_potential AS Export_Potential, average_yield_tons_per_ha AS Average_Yield_Tons_per_Ha,
    npk_ratio AS NPK_Ratio, temp_humidity_index AS Temp_Humidity_Index,
    rainfall_ph_interaction AS Rainfall_pH_Interaction, price_to_cost_ratio AS Price_to_Cost_Ratio,
    nutrient_balance AS Nutrient_Balance,
    coalesce(soils.code, labels['soil_type'], 0)::DOUBLE AS Soil_Type_Encoded,
    coalesce(waters.code, labels['water_requirement'], 0)::DOUBLE AS Water_Requirement_Encoded,
    coalesce(seasons.code, labels['season'], 0)::DOUBLE AS Season_Encoded,
    coalesce(exports.code, labels['export_potential'], 0)::DOUBLE AS Export_Potential_Encoded,
    coalesce(districts.code, labels['district'], 0)::DOUBLE AS District_Encoded,
    coalesce(crops.code, labels['commodity'], 0)::DOUBLE AS Commodity_Encoded
FROM features
LEFT JOIN sizes USING (fit_group)
LEFT JOIN (SELECT fit_group, label AS soil_type, code FROM codes WHERE column_name = 'soil_type') AS soils
    USING (fit_group, soil_type)
LEFT JOIN (SELECT fit_group, label AS water_requirement, code FROM codes WHERE column_name = 'water_requirement') AS waters
    USING (fit_group, water_requirement)
LEFT JOIN (SELECT fit_group, label AS season, code FROM codes WHERE column_name = 'season') AS seasons
    USING (fit_group, season)
LEFT JOIN (SELECT fit_group, label AS export_potential, code FROM codes WHERE column_name = 'export_potential') AS exports
    USING (fit_group, export_potential)
LEFT JOIN (SELECT fit_group, label AS district, code FROM codes WHERE column_name = 'district') AS districts
    USING (fit_group, district)
LEFT JOIN (SELECT fit_group, label AS commodity, code FROM codes WHERE column_name = 'commodity') AS crops
    USING (fit_group, commodity)
