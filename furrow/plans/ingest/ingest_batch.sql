WITH wanted AS (${pending_keys})
SELECT * FROM (${quoted_rows})
