SELECT *,
    (row_number() OVER (PARTITION BY column_name ORDER BY first_batch_id, first_count DESC, label) - 1)::DOUBLE AS code
FROM (
    SELECT column_name, label, min(batch_id) AS first_batch_id, arg_min(row_count, batch_id) AS first_count
    FROM (${batch_label_counts})
    GROUP BY ALL
)
