WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS response
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(response = page_id, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
