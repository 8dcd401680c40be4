-- Each readable ISO time in the issues and stars, with the UTC time that it names.
-- uses: record_entries
WITH parts AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d):(\d\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM (SELECT closed_at AS text FROM issues UNION SELECT created_at FROM record_entries)
)
SELECT text, try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
    try_cast(part.sign || part.hours AS INTEGER) * 60
    + try_cast(part.sign || part.minutes AS INTEGER), 0)) AS instant
FROM parts
