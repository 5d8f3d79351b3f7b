-- Each channel's runs of messages without a pause of more than 30 minutes.
WITH marked AS (
    SELECT channel, date, media,
           (date > lag(date) OVER (PARTITION BY channel ORDER BY date) + INTERVAL 30 MINUTE) IS TRUE AS is_break
    FROM raw_messages
    WHERE channel IS NOT NULL AND date IS NOT NULL
)
SELECT channel, min(date) AS session_start, max(date) AS session_end, count(*) AS messages,
       count(*) FILTER (media) AS media_messages
FROM (SELECT *, sum(is_break::INT) OVER (PARTITION BY channel ORDER BY date) AS session_no FROM marked)
GROUP BY channel, session_no
