SELECT quote_id, district, commodity, modal_price_rs_qtl, CASE WHEN is_fresh THEN response_id END AS response_id,
    CASE WHEN is_fresh THEN temperature ELSE 25 END AS temperature,
    CASE WHEN is_fresh THEN humidity ELSE 50 END AS humidity,
    CASE WHEN is_fresh THEN rainfall ELSE 0 END AS rainfall,
    is_fresh IS NOT TRUE AS is_fallback
FROM (SELECT *, fetched_at >= received_at - INTERVAL 24 HOUR AS is_fresh FROM (${quotes_and_readings}))
