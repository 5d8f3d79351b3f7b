-- The handles reachable from one channel, breadth first.
-- uses: channel_mentions
WITH RECURSIVE reached (handle, hops) USING KEY (handle) AS (
    SELECT 'zelvoria_market', 0
    UNION ALL
    SELECT DISTINCT to_handle, hops + 1
    FROM reached
    JOIN channel_mentions ON from_channel = handle
    WHERE to_handle NOT IN (SELECT handle FROM recurring.reached)
)
SELECT *, handle IN (SELECT lower(channel) FROM raw_messages WHERE channel IS NOT NULL) AS is_stored_channel
FROM reached
