-- Each channel's staged messages per weekday and hour.
-- uses: stage_messages
WITH slots AS (
    SELECT channel, dayofweek(timezone('UTC', date))::INT AS day_of_week,
           hour(timezone('UTC', date))::INT AS hour_of_day, count(*) AS messages
    FROM stage_messages
    WHERE channel IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY channel) AS share,
       row_number() OVER (PARTITION BY channel ORDER BY messages DESC, day_of_week, hour_of_day) = 1 AS is_peak
FROM slots
