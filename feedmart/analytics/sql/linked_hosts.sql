-- The web hosts that messages link to.
SELECT host, count(*) AS links, count(DISTINCT id) AS messages, count(DISTINCT channel) AS channels,
       min(date) AS first_seen, max(date) AS last_seen
FROM (
    SELECT *, rtrim(lower(unnest(regexp_extract_all(message, '(?i:http)[sS]?://([A-Za-z0-9.-]*)', 1))), '.') AS host
    FROM raw_messages
)
WHERE host <> ''
GROUP BY host
