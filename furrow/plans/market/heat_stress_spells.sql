WITH weeks AS (
    SELECT district, week_start,
        max((18e-1 * temperature + 32) - (55e-2 - 55e-4 * humidity) * (18e-1 * temperature - 26)) AS peak
    FROM (${dated_observations})
    WHERE temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING peak >= 80
), marked AS (
    SELECT *, week_start - lag(week_start) OVER (PARTITION BY district ORDER BY week_start) > 7 AS starts FROM weeks
)
SELECT district, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INTEGER AS week_count,
    max(peak) AS peak_index
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY district ORDER BY week_start) AS spell FROM marked)
GROUP BY district, spell
