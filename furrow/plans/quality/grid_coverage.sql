WITH slots AS (
    SELECT *, unnest((SELECT list(DISTINCT obs_date) FROM market_obs)) AS obs_date
    FROM (SELECT district, unnest((SELECT list(commodity) FROM target_commodities)) AS commodity FROM target_districts)
), landed AS (
    SELECT district, commodity, obs_date, coalesce(max(modal_price_rs_qtl) > 0, false) AS priced FROM market_obs GROUP BY ALL
), stretches AS (
    SELECT *, count(*) FILTER (priced) OVER (PARTITION BY district, commodity ORDER BY obs_date) AS stretch
    FROM slots LEFT JOIN landed USING (district, commodity, obs_date)
), gaps AS (
    SELECT *, count(*) FILTER (priced IS NOT TRUE) OVER (PARTITION BY district, commodity, stretch) AS gap FROM stretches
)
SELECT district, commodity, count(priced) AS dates_landed, count(*) FILTER (priced) AS dates_priced,
    count(*) FILTER (priced IS NOT TRUE) AS dates_missing, max(obs_date) FILTER (priced) AS last_priced_date,
    max(gap) AS longest_gap
FROM gaps
GROUP BY district, commodity
