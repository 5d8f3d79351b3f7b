-- Each detection with its message, if that was loaded in the seven days before.
-- uses: stage_messages
SELECT message_id, object_class, confidence, id IS NOT NULL AS matched, channel, chat_id,
       timezone('UTC', date)::DATE AS date_id
FROM raw_detections
LEFT JOIN stage_messages ON id = message_id AND detected_at BETWEEN loaded_at AND loaded_at + INTERVAL 168 HOUR
