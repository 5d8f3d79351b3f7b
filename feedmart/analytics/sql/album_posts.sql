-- Media messages of one channel and second.
SELECT channel, date_trunc('second', date) AS posted_at, count(DISTINCT id) AS messages,
       min(id) AS first_message_id, first(message ORDER BY id) FILTER (message <> '') AS caption,
       count(message_id) AS detections,
       count(DISTINCT (object_class, confidence)) FILTER (message_id IS NOT NULL) AS distinct_detections
FROM raw_messages
LEFT JOIN raw_detections ON message_id = id
WHERE media AND channel IS NOT NULL AND date IS NOT NULL
GROUP BY channel, posted_at
HAVING messages > 1
