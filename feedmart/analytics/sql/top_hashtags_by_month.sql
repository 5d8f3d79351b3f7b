-- The ten hashtags in the most messages of each month.
WITH uses AS (
    SELECT id, channel, date_trunc('month', timezone('UTC', date))::DATE AS month_start,
           lower(unnest(regexp_extract_all(message, '#([\p{L}\p{Nd}_]+)', 1))) AS hashtag
    FROM raw_messages
    WHERE date IS NOT NULL
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY count(DISTINCT id) DESC, hashtag))::INT AS place,
       hashtag, count(DISTINCT id) AS messages, count(DISTINCT channel) AS channels
FROM uses
GROUP BY month_start, hashtag
QUALIFY place <= 10
