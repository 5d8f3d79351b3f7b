-- Each product's detections and channels, week by week without gaps.
-- uses: stage_messages
WITH shown AS (
    SELECT object_class AS product, date_trunc('week', timezone('UTC', date))::DATE AS week_start, id, channel
    FROM raw_detections
    JOIN stage_messages ON id = message_id
), weeks AS (
    SELECT product, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM shown
    GROUP BY product
), counts AS (
    SELECT product, week_start, count(id) AS mentions, count(DISTINCT channel) AS channels
    FROM weeks
    LEFT JOIN shown USING (product, week_start)
    GROUP BY ALL
)
SELECT *, mentions - lag(mentions) OVER by_week AS mentions_change,
       mentions_change / nullif(lag(mentions) OVER by_week, 0) AS growth
FROM counts
WINDOW by_week AS (PARTITION BY product ORDER BY week_start)
