-- How many rows of each batch have each label of the six category columns.
SELECT batch_id, column_name, label, count(*) AS row_count
FROM (SELECT * FROM market_obs LEFT JOIN soil_lookup USING (district) LEFT JOIN crop_metadata USING (commodity))
    UNPIVOT (label FOR column_name IN (soil_type, water_requirement, season, export_potential, district, commodity))
GROUP BY batch_id, column_name, label
