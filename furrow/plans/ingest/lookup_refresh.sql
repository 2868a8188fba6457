SELECT 'soil' AS lookup, district AS lookup_key, * EXCLUDE (district) FROM soil_lookup
UNION ALL BY NAME
SELECT 'crop' AS lookup, commodity AS lookup_key, * EXCLUDE (commodity) FROM crop_metadata
