WITH table_rows AS (
    SELECT capture_id, district, commodity, headers,
        CAST(generate_subscripts(body_rows, 1) AS INTEGER) AS row_no, unnest(body_rows) AS cells
    FROM (${page_cells})
    WHERE status IN ('ok', 'short_row')
), numbered AS (
    SELECT *, list_transform(['min price', 'max price', 'modal price', 'arrivals'], lambda header: TRY_CAST(
        regexp_extract(replace(cells[list_position(headers, header)], ',', ''), '^-?[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE
    )) AS numbers
    FROM table_rows
    WHERE len(cells) >= 7
)
SELECT capture_id, row_no, district, commodity, cells[1] AS market, cells[2] AS variety, cells[3] AS grade,
    numbers[1] AS min_price, numbers[2] AS max_price, numbers[3] AS modal_price, numbers[4] AS arrival
FROM numbered
