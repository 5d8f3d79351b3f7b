-- Staged messages, channels and detections per month, quarter and year, and in total.
-- uses: stage_messages
WITH dated AS (
    SELECT id, media, channel, message_id,
           date_trunc('month', timezone('UTC', date))::DATE AS month_start,
           date_trunc('quarter', timezone('UTC', date))::DATE AS quarter_start,
           date_trunc('year', timezone('UTC', date))::DATE AS year_start
    FROM stage_messages
    LEFT JOIN raw_detections ON message_id = id
    WHERE date IS NOT NULL
)
SELECT CASE WHEN month_start IS NOT NULL THEN 'month' WHEN quarter_start IS NOT NULL THEN 'quarter'
            WHEN year_start IS NOT NULL THEN 'year' ELSE 'total' END AS grain,
       coalesce(month_start, quarter_start, year_start) AS period_start,
       count(DISTINCT id) AS messages, count(DISTINCT id) FILTER (media) AS media_messages,
       count(DISTINCT channel) AS channels, count(message_id) AS detections
FROM dated
GROUP BY GROUPING SETS (month_start, quarter_start, year_start, ())
