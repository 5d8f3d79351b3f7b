-- Each channel's messages on every day from its first to its last.
WITH counts AS (
    SELECT channel, timezone('UTC', date)::DATE AS activity_day, count(*) AS posted
    FROM raw_messages
    WHERE channel IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT channel,
           unnest(generate_series(min(activity_day), max(activity_day), INTERVAL 1 DAY))::DATE AS activity_day
    FROM counts
    GROUP BY channel
)
SELECT channel, activity_day, ifnull(posted, 0) AS messages
FROM days
LEFT JOIN counts USING (channel, activity_day)
