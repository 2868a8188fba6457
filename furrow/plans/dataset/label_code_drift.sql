WITH coded AS (
    SELECT *, (row_number() OVER (PARTITION BY batch_id, column_name ORDER BY row_count DESC, label) - 1)::DOUBLE AS code
    FROM (${batch_label_counts})
), followed AS (
    SELECT *, lag(code) OVER (PARTITION BY column_name, label ORDER BY batch_id) AS previous_code FROM coded
)
SELECT column_name, label, count(*) AS batch_count, min(code) AS min_code, max(code) AS max_code,
    arg_max(code, batch_id) AS last_code, count(*) FILTER (code <> previous_code) AS code_changes
FROM followed
GROUP BY ALL
