-- Messages per channel and day, and how many of them were loaded after the first build.
SELECT channel, timezone('UTC', date)::DATE AS activity_day, count(*) AS messages,
       count(*) FILTER (loaded_at >= TIMESTAMPTZ '2025-02-15 00:00:00+00') AS merged_messages
FROM raw_messages
GROUP BY ALL
