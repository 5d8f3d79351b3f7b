-- The ten most detected products of every seven-day window.
WITH counts AS (
    SELECT first_day, object_class AS product, count(*) AS mentions
    FROM (SELECT *, timezone('UTC', detected_at)::DATE - unnest(range(7))::INT AS first_day FROM raw_detections)
    GROUP BY ALL
)
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start,
       timezone('UTC', (first_day + 7)::TIMESTAMP) AS window_end,
       (row_number() OVER (PARTITION BY first_day ORDER BY mentions DESC, product))::INT AS place,
       product, mentions
FROM counts
QUALIFY place <= 10
