SELECT DISTINCT date_scraped, district, apmc, commodity, false AS was_added FROM extraction_log
UNION ALL
SELECT *, true FROM (
    SELECT * FROM (${landed_keys})
    EXCEPT
    SELECT date_scraped, district, apmc, commodity FROM extraction_log
)
