WITH searches AS (
    SELECT CAST(captured_at AS DATE) AS capture_date, district, commodity,
        list(status ORDER BY captured_at, capture_id) AS statuses
    FROM (${page_cells})
    GROUP BY ALL
)
SELECT capture_date, commodity, sum(len(statuses))::BIGINT AS pages, count(*) AS searches,
    count(*) FILTER ('ok' IN statuses) AS succeeded,
    count(*) FILTER ('ok' NOT IN statuses AND 'no_data' IN statuses) AS no_data,
    count(*) FILTER ('ok' NOT IN statuses AND 'no_data' NOT IN statuses) AS failed,
    count(*) FILTER ('ok' IN statuses AND statuses[1] <> 'ok') AS recovered
FROM searches
GROUP BY capture_date, commodity
