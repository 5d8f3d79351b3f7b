-- The messages, chats and detections behind failed assertions.
-- uses: stage_messages
WITH linked AS (SELECT * FROM raw_detections LEFT JOIN stage_messages ON id = message_id)
SELECT 'null_date' AS problem, id AS subject_id, 1::BIGINT AS row_count FROM stage_messages WHERE date IS NULL
UNION ALL SELECT 'null_chat_id', id, 1 FROM stage_messages WHERE chat_id IS NULL
UNION ALL SELECT 'null_channel', id, 1 FROM stage_messages WHERE channel IS NULL
UNION ALL SELECT 'repeated_chat_id', chat_id, count(*)
    FROM (SELECT DISTINCT chat_id, channel FROM stage_messages WHERE chat_id IS NOT NULL)
    GROUP BY chat_id HAVING count(*) > 1
UNION ALL SELECT 'orphan_detection', message_id, count(*) FROM linked WHERE id IS NULL GROUP BY message_id
UNION ALL SELECT 'detection_without_channel', message_id, count(*)
    FROM linked WHERE channel IS NULL OR chat_id IS NULL GROUP BY message_id
UNION ALL SELECT 'detection_without_date', message_id, count(*)
    FROM linked WHERE date IS NULL GROUP BY message_id
