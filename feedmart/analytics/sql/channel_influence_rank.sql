-- Twenty steps of PageRank over the mentions between stored channels.
-- uses: channel_mentions
WITH RECURSIVE nodes AS (
    SELECT channel, count(*) OVER () AS size
    FROM (SELECT DISTINCT lower(channel) AS channel FROM raw_messages WHERE channel IS NOT NULL)
), links AS (
    SELECT from_channel, to_handle, messages / sum(messages) OVER (PARTITION BY from_channel) AS share
    FROM channel_mentions
    WHERE is_stored_channel
), routes AS (
    SELECT *, false AS is_dead_end FROM links
    UNION ALL
    SELECT channel, channel, 0, channel NOT IN (SELECT from_channel FROM links) FROM nodes
), scores AS (
    SELECT 0 AS step, channel, size, 1 / size AS score FROM nodes
    UNION ALL
    SELECT step + 1, to_handle, size,
           0.15::DOUBLE / size + 0.85 * (sum(score * share) + sum(sum(score * is_dead_end::INT)) OVER () / size)
    FROM scores
    JOIN routes ON from_channel = channel
    WHERE step < 20
    GROUP BY step, to_handle, size
)
SELECT channel, score, (SELECT count(*) FROM links WHERE to_handle = channel) AS mentioned_by
FROM scores
WHERE step = 20
