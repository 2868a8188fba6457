SELECT capture_id, district, commodity, status,
    CASE WHEN status = 'ok' THEN body_rows[1][4] END AS modal_price_text,
    CASE WHEN status = 'ok' THEN body_rows[1][7] END AS arrival_text
FROM (${page_cells})
