SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, label) - 1)::DOUBLE AS code
FROM (SELECT column_name, label, sum(row_count)::BIGINT AS row_count FROM (${batch_label_counts}) GROUP BY ALL)
