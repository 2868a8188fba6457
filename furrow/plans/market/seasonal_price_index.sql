WITH months AS (
    SELECT commodity, month(day)::INTEGER AS month_no, count(*) AS row_count,
        median(modal_price_rs_qtl::DOUBLE) AS median_price,
        sum(arrival_quantity_qtl) FILTER (arrival_quantity_qtl > 0) AS arrival
    FROM (${dated_observations})
    WHERE modal_price_rs_qtl > 0
    GROUP BY ALL
)
SELECT commodity, month_no, season, row_count, median_price,
    100 * median_price / avg(median_price) OVER (PARTITION BY commodity) AS seasonal_index,
    coalesce(arrival, 0) / sum(arrival) OVER (PARTITION BY commodity) AS arrival_share
FROM months LEFT JOIN crop_metadata USING (commodity)
