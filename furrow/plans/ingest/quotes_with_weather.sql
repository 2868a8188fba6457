SELECT quote_id, received_at, district, commodity, modal_price_rs_qtl, response_id,
    (epoch_us(received_at) - epoch_us(fetched_at)) // 1000000 AS age_seconds,
    coalesce(temperature, 25) AS temperature, coalesce(humidity, 50) AS humidity, coalesce(rainfall, 0) AS rainfall,
    response_id IS NULL AS is_fallback
FROM (${quotes_and_readings})
