-- Which channel mentions which handle. \B keeps out an @ that follows a letter, digit or underscore.
WITH edges AS (
    SELECT from_channel, to_handle, count(DISTINCT id) AS messages
    FROM (
        SELECT id, lower(channel) AS from_channel,
               lower(unnest(regexp_extract_all(message, '\B@(\w+)', 1))) AS to_handle
        FROM raw_messages
    )
    WHERE from_channel <> to_handle
    GROUP BY ALL
)
SELECT edges.*,
       edges.to_handle IN (SELECT lower(channel) FROM raw_messages WHERE channel IS NOT NULL) AS is_stored_channel,
       back.messages IS NOT NULL AS is_mutual
FROM edges
LEFT JOIN edges AS back ON back.from_channel = edges.to_handle AND back.to_handle = edges.from_channel
