-- The key of every landed row of both ingest versions.
SELECT obs_date, district, apmc_name, commodity FROM market_obs
UNION ALL
SELECT obs_date, district, apmc_name, commodity FROM legacy_obs
