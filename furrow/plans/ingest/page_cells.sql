-- Every page once, with its status and the cleaned headers and body cells of its first table.
-- It covers the markup and the entities that the portal prints, not all of HTML.
WITH tidied AS (
    SELECT * EXCLUDE (html), html IS NULL AS failed,
        regexp_replace(
            regexp_replace(
                regexp_replace(html, '(?i)<(/?(?:h3|table|tbody|tr|td|th))(?:\s[^>]*)?>', chr(1) || '\1' || chr(2), 'g'),
                '</?[A-Za-z][^>]*>', '', 'g'),
            '(?:\s|\x{a0}|&nbsp;|&#160;|&#[xX][aA]0;)+', ' ', 'g'
        ).replace('&quot;', '"').replace('&#39;', '''').replace('&#x27;', '''')
         .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS page
    FROM (SELECT DISTINCT * FROM portal_pages)
), first_tables AS (
    SELECT *, regexp_extract_all(page, '(?i)\x01table\x02(.*?)\x01/table\x02', 1)[1] AS first_table FROM tidied
), split AS (
    SELECT *,
        list_transform(regexp_extract_all(first_table, '(?i)\x01th\x02(.*?)\x01/th\x02', 1),
            lambda header: lower(trim(header))) AS headers,
        list_transform(
            regexp_extract_all(
                array_to_string(regexp_extract_all(first_table, '(?i)\x01tbody\x02(.*?)\x01/tbody\x02', 1), ''),
                '(?i)\x01tr\x02(.*?)\x01/tr\x02', 1),
            lambda line: list_transform(
                regexp_extract_all(line, '(?i)\x01td\x02(.*?)\x01/td\x02', 1), lambda cell: trim(cell))
        ) AS body_rows
    FROM first_tables
)
SELECT capture_id, captured_at, district, commodity, headers, body_rows, CASE
    WHEN failed THEN 'error'
    WHEN regexp_matches(page, '\x01[hH]3\x02[^\x01]*No Data Available') THEN 'no_data'
    WHEN first_table IS NULL THEN 'no_table'
    WHEN coalesce(len(body_rows), 0) = 0 THEN 'no_rows'
    WHEN len(body_rows[1]) < 7 THEN 'short_row'
    ELSE 'ok' END AS status
FROM split
