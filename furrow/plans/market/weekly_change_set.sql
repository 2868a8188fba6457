WITH ranked AS (
    SELECT district, apmc_name, commodity, modal_price_rs_qtl AS price, dense_rank() OVER (ORDER BY obs_date DESC) AS age
    FROM market_obs
    QUALIFY row_number() OVER (PARTITION BY obs_date, district, apmc_name, commodity ORDER BY batch_id DESC) = 1
)
SELECT district, apmc_name, commodity,
    CASE WHEN earlier.age IS NULL THEN 'added' WHEN later.age IS NULL THEN 'dropped' ELSE 'repriced' END AS change_type,
    earlier.price AS previous_price, later.price AS current_price, later.price - earlier.price AS price_change
FROM (SELECT * FROM ranked WHERE age = 2) AS earlier
FULL JOIN (SELECT * FROM ranked WHERE age = 1) AS later USING (district, apmc_name, commodity)
WHERE earlier.age IS NULL OR later.age IS NULL OR earlier.price IS DISTINCT FROM later.price
