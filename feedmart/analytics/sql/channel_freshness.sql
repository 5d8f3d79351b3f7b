-- How current each channel is and how late its messages were loaded.
SELECT channel, count(*) AS messages, max(date) AS last_posted_at, max(loaded_at) AS last_loaded_at,
       (max(max(load_day)) OVER () - max(load_day))::INT AS days_behind,
       count(*) FILTER (delay > 48 * 3600) AS late_messages,
       median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT *, timezone('UTC', loaded_at)::DATE AS load_day, (epoch_us(loaded_at) - epoch_us(date)) / 1e6 AS delay
    FROM raw_messages
)
GROUP BY channel
