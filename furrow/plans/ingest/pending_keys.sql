-- The target pairs that the ledger lacks for the default run date.
SELECT '2024-12-29' AS obs_date, district, district || '-Market-Yard' AS apmc_name, commodity
FROM (SELECT district, unnest((SELECT list(commodity) FROM target_commodities)) AS commodity FROM target_districts)
ANTI JOIN (SELECT * FROM extraction_log WHERE date_scraped = '2024-12-29') USING (district, commodity)
