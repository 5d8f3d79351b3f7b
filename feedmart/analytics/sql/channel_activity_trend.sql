-- Daily series with a weekly mean and a running total.
-- uses: channel_days
SELECT *, avg(messages) OVER (by_day ROWS 6 PRECEDING) AS average_7d,
       (sum(messages) OVER by_day)::BIGINT AS running_total
FROM channel_days
WINDOW by_day AS (PARTITION BY channel ORDER BY activity_day)
