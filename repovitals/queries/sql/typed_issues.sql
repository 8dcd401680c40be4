-- Every issue with its closing time decoded.
-- uses: iso_times
SELECT issues.*, instant AS closed_time, state IS NOT DISTINCT FROM 'open' AS is_open
FROM issues
LEFT JOIN iso_times ON text = closed_at
