-- Both facts after a build at the start of 2025, a refresh a month later and a last one.
-- uses: stage_messages
WITH cuts AS (
    SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS first, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS second
), staged AS (
    SELECT *, (1 + (loaded_at >= first)::INT + (loaded_at >= second)::INT) AS run FROM stage_messages, cuts
), channels AS (
    SELECT channel, chat_id, row_number() OVER (ORDER BY min(run), channel NULLS LAST, chat_id NULLS LAST) AS channel_id
    FROM staged GROUP BY channel, chat_id
), facts AS (
    SELECT id AS message_id, channel_id, timezone('UTC', date)::DATE AS date_id, run
    FROM staged LEFT JOIN channels USING (channel, chat_id)
)
SELECT 'fct_messages' AS model, message_id, channel_id, date_id, NULL::VARCHAR AS object_class,
       NULL::DOUBLE AS confidence, run AS written_in
FROM facts
UNION ALL
SELECT 'fct_image_detections', message_id, channel_id, date_id, object_class, confidence,
       greatest(1 + (detected_at >= first)::INT + (detected_at >= second)::INT,
                if(channel_id IS NULL AND date_id IS NULL, 0, run))
FROM raw_detections LEFT JOIN facts USING (message_id), cuts
