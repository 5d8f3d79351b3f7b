-- The feed's messages per channel and day, as first seen.
SELECT channel, timezone('UTC', date)::DATE AS activity_day, count(*) AS messages, count(media) AS media_messages
FROM (SELECT * FROM channel_feed QUALIFY row_number() OVER (PARTITION BY channel, id ORDER BY scraped_at) = 1)
GROUP BY ALL
