WITH wanted AS (
    SELECT DISTINCT obs_date, district, district || '-Market-Yard' AS apmc_name, commodity
    FROM (SELECT date_scraped AS obs_date, district, commodity FROM extraction_log WHERE date_scraped = '2024-12-29')
    ANTI JOIN (${landed_keys}) USING (obs_date, district, commodity)
)
SELECT * FROM (${quoted_rows})
