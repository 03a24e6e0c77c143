-- Each page as the WARC record that stands for it.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Every ten hexadecimal digits of the SHA-1 make eight digits of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(sha1(payload), place // 8 * 10 + 1, 10))::BIGINT >> (35 - place % 8 * 5)) % 32 + 1
        ]
        FOR place IN range(32)
    ], '') AS payload_digest,
    if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
