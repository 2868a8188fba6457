WITH converted AS (
    SELECT *, list_transform([modal_price_rs_qtl, arrival_quantity_qtl], lambda printed: CAST(round(TRY_CAST(
        regexp_extract(
            regexp_replace(replace(printed, ',', ''), '(\.[0-9])[0-9]*', '\1'),
            '^[[:space:]]*(-?[0-9]{1,15}(\.[0-9])?)[[:space:]]*$', 1
        ) AS DECIMAL(18, 1))) AS BIGINT)) AS numbers
    FROM legacy_obs
)
SELECT batch_id, obs_date, district, apmc_name, commodity, numbers[2] AS arrival_quantity_qtl,
    CAST(NULL AS BIGINT) AS min_price_rs_qtl, CAST(NULL AS BIGINT) AS max_price_rs_qtl, numbers[1] AS modal_price_rs_qtl,
    temperature_c AS temperature, humidity_pct AS humidity, rainfall_mm AS rainfall,
    (converted.modal_price_rs_qtl IS NOT NULL AND numbers[1] IS NULL)
        OR (converted.arrival_quantity_qtl IS NOT NULL AND numbers[2] IS NULL) AS parse_failed
FROM converted
