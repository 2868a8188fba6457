-- Every quote once, with the last usable reading of its district at the time, if there is one.
WITH usable AS (
    SELECT * FROM (${weather_parse}) WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY district, fetched_at ORDER BY response_id DESC) = 1
)
SELECT quotes.*, usable.response_id, usable.fetched_at, usable.temperature, usable.humidity, usable.rainfall
FROM (SELECT DISTINCT * FROM market_quotes) AS quotes
ASOF LEFT JOIN usable ON quotes.district = usable.district AND quotes.received_at >= usable.fetched_at
