WITH batches AS (
    SELECT batch_id, count(*) AS n, batch_id = max(batch_id) OVER () AS is_newest,
        sum(Soil_Type_Encoded + Water_Requirement_Encoded + Season_Encoded + Export_Potential_Encoded
            + District_Encoded + Commodity_Encoded)::BIGINT AS code_sum
    FROM (${ml_ready_backfill})
    GROUP BY batch_id
)
SELECT attempt_no, batch_id, n AS raw_rows, n AS dataset_rows, n AS export_rows, code_sum,
    CASE WHEN is_newest THEN 3 ELSE 1 END AS written_in
FROM batches, (VALUES (1), (2), (3), (4)) AS attempts(attempt_no)
WHERE attempt_no >= 3 OR NOT is_newest
