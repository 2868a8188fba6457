WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        row_number() OVER same AS place, first_value(page_id) OVER same AS first_page
    FROM pages
    WINDOW same AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes,
    -- Five hex digits make four base32 digits.
    array_to_string(list_transform(range(32), lambda i:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ((('0x' || substr(digest, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)]
    ), '') AS payload_digest,
    CASE WHEN place = 1 THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN place > 1 THEN first_page END AS refers_to
FROM payloads
