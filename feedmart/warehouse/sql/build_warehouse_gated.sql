-- How far a gated build gets. With unique message ids, only null keys, renamed chats and orphans can fail it.
-- uses: stage_messages
WITH builds (build) AS (VALUES ('all'), ('complete')), staged AS (
    SELECT 'all' AS build, * FROM stage_messages
    UNION ALL
    SELECT 'complete', * FROM stage_messages WHERE date IS NOT NULL AND chat_id IS NOT NULL AND channel IS NOT NULL
), findings AS (
    SELECT build, count(id) AS messages,
           (count(date) < messages)::INT + (count(chat_id) < messages)::INT + (count(channel) < messages)::INT
               AS null_columns,
           count(DISTINCT (channel, chat_id)) FILTER (id IS NOT NULL) AS pairs,
           (pairs > count(DISTINCT chat_id))::INT AS has_renames,
           ifnull(timezone('UTC', max(date))::DATE - timezone('UTC', min(date))::DATE + 1, 0) AS days,
           (SELECT count(*) FROM raw_detections) AS detections,
           ifnull(sum(found), 0) AS linked
    FROM builds
    LEFT JOIN staged USING (build)
    LEFT JOIN (SELECT message_id, count(*) AS found FROM raw_detections GROUP BY 1) ON message_id = id
    GROUP BY build
), models (build, model, is_built, size, failed) AS (
    SELECT build, 'stg_messages', true, messages, null_columns FROM findings
    UNION ALL SELECT build, 'dim_channels', null_columns = 0, pairs, has_renames FROM findings
    UNION ALL SELECT build, 'dim_dates', null_columns = 0, days, 0 FROM findings
    UNION ALL SELECT build, 'fct_messages', null_columns + has_renames = 0, messages, 0 FROM findings
    UNION ALL SELECT build, 'fct_image_detections', null_columns + has_renames = 0, detections,
                     if(linked < detections, 3, 0) FROM findings
)
SELECT build, model, CASE WHEN NOT is_built THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(is_built, size, NULL) AS row_count, if(is_built, failed, NULL)::BIGINT AS failed_assertions
FROM models
