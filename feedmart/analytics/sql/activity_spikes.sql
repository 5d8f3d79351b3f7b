-- Days more than three standard deviations above the 28 before. The margin absorbs floating-point error.
-- uses: channel_days
SELECT *, avg(messages) OVER baseline AS baseline_mean, stddev_pop(messages) OVER baseline AS baseline_stddev
FROM channel_days
WINDOW baseline AS (PARTITION BY channel ORDER BY activity_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 28 AND messages >= 5 AND messages > baseline_mean + 3 * baseline_stddev + 1e-9
