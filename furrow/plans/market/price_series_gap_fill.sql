WITH observed AS (
    SELECT district, commodity, week_start, count(*) AS reports, avg(modal_price_rs_qtl) AS mean_price
    FROM (${dated_observations})
    WHERE modal_price_rs_qtl > 0
    GROUP BY ALL
), calendar AS (
    SELECT district, commodity,
        CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM observed
    GROUP BY district, commodity
)
SELECT calendar.*, CASE WHEN earlier.week_start = later.week_start THEN earlier.reports ELSE 0 END AS row_count,
    earlier.mean_price + (later.mean_price - earlier.mean_price) * (calendar.week_start - earlier.week_start)
        / greatest(later.week_start - earlier.week_start, 1) AS price,
    earlier.week_start <> later.week_start AS is_filled
FROM calendar
ASOF JOIN observed AS earlier ON calendar.district = earlier.district AND calendar.commodity = earlier.commodity
    AND calendar.week_start >= earlier.week_start
ASOF JOIN observed AS later ON calendar.district = later.district AND calendar.commodity = later.commodity
    AND calendar.week_start <= later.week_start
