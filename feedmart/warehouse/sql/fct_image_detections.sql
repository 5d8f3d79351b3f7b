-- The detection facts, without their build time.
-- uses: fct_messages
SELECT message_id, channel_id, date_id, object_class, confidence
FROM raw_detections
LEFT JOIN fct_messages USING (message_id)
