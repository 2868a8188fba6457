WITH logged AS (
    SELECT date_scraped AS obs_date, district, commodity, count(*) AS in_ledger FROM extraction_log GROUP BY ALL
), landed AS (
    SELECT obs_date, district, commodity, count(*) AS in_data FROM (${landed_keys}) GROUP BY ALL
)
SELECT obs_date, district, commodity,
    CASE WHEN in_data IS NULL THEN 'logged_not_landed' ELSE 'landed_not_logged' END AS problem,
    coalesce(in_ledger, 0) AS ledger_rows, coalesce(in_data, 0) AS landed_rows
FROM logged FULL JOIN landed USING (obs_date, district, commodity)
WHERE in_ledger IS NULL OR in_data IS NULL
