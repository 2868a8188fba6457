WITH found AS (
    SELECT *, list_transform([4, list_position(headers, 'modal price')], lambda cell: TRY_CAST(
        regexp_extract(replace(body_rows[1][cell], ',', ''), '^-?[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE
    )) AS prices
    FROM (${page_cells})
    WHERE status = 'ok'
)
SELECT CAST(captured_at AS DATE) AS capture_date, commodity, count(*) AS pages,
    count(*) FILTER (list_position(headers, 'modal price') IS DISTINCT FROM 4) AS reordered_pages,
    count(*) FILTER (prices[1] <> prices[2]) AS misread_prices,
    avg(prices[1] / nullif(prices[2], 0)) FILTER (prices[1] <> prices[2]) AS mean_ratio
FROM found
GROUP BY ALL
