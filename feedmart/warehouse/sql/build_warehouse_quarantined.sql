-- Each chat of a warehouse built without the incomplete messages, under its newest name.
-- uses: stage_messages
WITH chats AS (
    SELECT first(channel ORDER BY date DESC, id DESC) AS name, chat_id,
           count(DISTINCT id) AS messages, count(message_id) AS detections,
           timezone('UTC', min(date))::DATE AS first_day, timezone('UTC', max(date))::DATE AS last_day
    FROM stage_messages
    LEFT JOIN raw_detections ON message_id = id
    WHERE date IS NOT NULL AND chat_id IS NOT NULL AND channel IS NOT NULL
    GROUP BY chat_id
)
SELECT row_number() OVER (ORDER BY name, chat_id) AS channel_id, name AS channel, * EXCLUDE name FROM chats
