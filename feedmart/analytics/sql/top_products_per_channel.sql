-- Each channel's ten most detected products.
-- uses: stage_messages
SELECT channel, (row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, object_class))::INT AS place,
       object_class AS product, count(*) AS mentions, count(DISTINCT id) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM raw_detections
JOIN stage_messages ON id = message_id
WHERE channel IS NOT NULL
GROUP BY channel, object_class
QUALIFY place <= 10
