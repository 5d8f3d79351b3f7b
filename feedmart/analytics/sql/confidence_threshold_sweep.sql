-- Product counts and ranks under cut-offs from 25% to 95%.
WITH tried AS (
    SELECT *, confidence >= threshold_percent / 100 AND NOT isnan(confidence) AS passes
    FROM (SELECT *, unnest(range(25, 100, 5))::INT AS threshold_percent FROM raw_detections)
)
SELECT object_class AS product, threshold_percent, count(*) FILTER (passes) AS mentions,
       count(DISTINCT message_id) FILTER (passes) AS messages,
       (rank() OVER (PARTITION BY threshold_percent ORDER BY mentions DESC))::INT AS place
FROM tried
GROUP BY object_class, threshold_percent
