WITH landed AS (
    SELECT * EXCLUDE (batch_id), true AS was_there FROM market_obs
    QUALIFY row_number() OVER (PARTITION BY obs_date, district, apmc_name, commodity ORDER BY batch_id DESC) = 1
), winners AS (
    SELECT strftime(quote_date, '%Y-%m-%d') AS obs_date, * EXCLUDE (quote_date, received_at) FROM market_quotes
    WHERE quote_date IS NOT NULL AND district IS NOT NULL AND apmc_name IS NOT NULL AND commodity IS NOT NULL
        AND modal_price_rs_qtl > 0
    QUALIFY row_number() OVER (
        PARTITION BY quote_date, district, apmc_name, commodity ORDER BY received_at DESC, quote_id DESC) = 1
)
SELECT * EXCLUDE (was_there), CAST(NULL AS BIGINT) AS quote_id, 'kept' AS origin
FROM landed ANTI JOIN winners USING (obs_date, district, apmc_name, commodity)
UNION ALL BY NAME
SELECT winners.*, temperature, humidity, rainfall, CASE WHEN was_there THEN 'updated' ELSE 'inserted' END AS origin
FROM winners LEFT JOIN landed USING (obs_date, district, apmc_name, commodity)
