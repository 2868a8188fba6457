SELECT batch_id, count(*) AS row_count, count(DISTINCT (obs_date, district, apmc_name, commodity)) AS key_count,
    min(obs_date) AS first_obs_date, max(obs_date) AS last_obs_date, batch_id = max(batch_id) OVER () AS is_newest
FROM market_obs
GROUP BY batch_id
