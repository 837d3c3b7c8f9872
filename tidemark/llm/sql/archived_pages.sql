-- What archiving all pages and reading them back gives. DuckDB has no base32, so it is spelled out by five bits.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), hashed AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 161, 5)], ''
       ) AS payload_digest,
       IF(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM hashed
