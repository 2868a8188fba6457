WITH observations AS (SELECT *, '' AS fit_group, batch_id < '20240101' AS is_fitted FROM market_obs),
coded AS (${dataset_rows}),
fitted AS (SELECT * FROM coded WHERE batch_id < '20240101')
SELECT batch_id, "Date" AS obs_date, District AS district, APMC_Name AS apmc_name, Commodity AS commodity,
    Soil_Type_Encoded AS soil_type_encoded, Water_Requirement_Encoded AS water_requirement_encoded,
    Season_Encoded AS season_encoded, Export_Potential_Encoded AS export_potential_encoded,
    District_Encoded AS district_encoded, Commodity_Encoded AS commodity_encoded,
    (Soil_Type IS NOT NULL AND Soil_Type_Encoded = (SELECT count(DISTINCT Soil_Type) FROM fitted))::INTEGER
    + (Water_Requirement IS NOT NULL
        AND Water_Requirement_Encoded = (SELECT count(DISTINCT Water_Requirement) FROM fitted))::INTEGER
    + (Season IS NOT NULL AND Season_Encoded = (SELECT count(DISTINCT Season) FROM fitted))::INTEGER
    + (Export_Potential IS NOT NULL
        AND Export_Potential_Encoded = (SELECT count(DISTINCT Export_Potential) FROM fitted))::INTEGER
    + (District_Encoded = (SELECT count(DISTINCT District) FROM fitted))::INTEGER
    + (Commodity_Encoded = (SELECT count(DISTINCT Commodity) FROM fitted))::INTEGER AS unseen_count
FROM coded
WHERE batch_id >= '20240101'
