-- The failures of each of the 24 assertions.
-- uses: stage_messages, dim_channels, dim_dates, fct_messages, fct_image_detections
WITH null_counts AS (
    UNPIVOT (
        SELECT 'stg_messages' AS model, count(*) - count(COLUMNS(['id', 'chat_id', 'channel', 'date']))
        FROM stage_messages
        UNION ALL BY NAME
        SELECT 'dim_channels' AS model, count(*) - count(COLUMNS(*)) FROM dim_channels
        UNION ALL BY NAME
        SELECT 'dim_dates' AS model, count(*) - count(date_id) AS date_id FROM dim_dates
        UNION ALL BY NAME
        SELECT 'fct_messages' AS model, count(*) - count(message_id) AS message_id FROM fct_messages
        UNION ALL BY NAME
        SELECT 'fct_image_detections' AS model, count(*) - count(COLUMNS(*)) FROM fct_image_detections
    ) ON COLUMNS(* EXCLUDE model) INTO NAME column_name VALUE failures
), counts (model, assertion, column_name, failures) AS (
    SELECT model, 'not_null', column_name, failures FROM null_counts
    UNION ALL SELECT 'stg_messages', 'text_or_media', 'message_text', count(*)
        FROM stage_messages WHERE ifnull(length(message_text), 0) = 0 AND NOT media
    UNION ALL SELECT 'dim_channels', 'unique', 'channel_id', count(channel_id)
        FROM (SELECT channel_id FROM dim_channels GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_channels', 'unique', 'chat_id', count(chat_id)
        FROM (SELECT chat_id FROM dim_channels GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_dates', 'unique', 'date_id', count(date_id)
        FROM (SELECT date_id FROM dim_dates GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fct_messages', 'unique', 'message_id', count(message_id)
        FROM (SELECT message_id FROM fct_messages GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fct_messages', 'relationships', 'channel_id', count(channel_id)
        FROM fct_messages ANTI JOIN dim_channels USING (channel_id)
    UNION ALL SELECT 'fct_messages', 'relationships', 'date_id', count(date_id)
        FROM fct_messages ANTI JOIN dim_dates USING (date_id)
    UNION ALL SELECT 'fct_image_detections', 'relationships', 'channel_id', count(channel_id)
        FROM fct_image_detections ANTI JOIN dim_channels USING (channel_id)
    UNION ALL SELECT 'fct_image_detections', 'relationships', 'date_id', count(date_id)
        FROM fct_image_detections ANTI JOIN dim_dates USING (date_id)
    UNION ALL SELECT 'fct_image_detections', 'relationships', 'message_id', count(message_id)
        FROM fct_image_detections ANTI JOIN fct_messages USING (message_id)
)
SELECT *, failures = 0 AS passed FROM counts
