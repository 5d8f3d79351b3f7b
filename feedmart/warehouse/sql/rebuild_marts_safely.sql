-- What a rebuild from all rows changes in marts that were built at the start of February 2025.
-- uses: stage_messages, dim_channels
WITH staged AS (
    SELECT *, timezone('UTC', date)::DATE AS day, loaded_at < TIMESTAMPTZ '2025-02-01 00:00:00+00' AS is_old
    FROM stage_messages
), channels AS (
    SELECT channel, chat_id, channel_id, bool_or(is_old) AS was_known,
           row_number() OVER (PARTITION BY bool_or(is_old) ORDER BY channel_id) <> channel_id AS is_renumbered
    FROM (SELECT dim_channels.*, is_old FROM staged JOIN dim_channels
          ON staged.channel IS NOT DISTINCT FROM dim_channels.channel
          AND staged.chat_id IS NOT DISTINCT FROM dim_channels.chat_id)
    GROUP BY channel, chat_id, channel_id
), facts AS (
    SELECT * FROM staged LEFT JOIN channels USING (channel, chat_id)
), counts AS (
    SELECT 'dim_channels' AS model, count(*) FILTER (was_known) AS rows_before, count(*) AS rows_after,
           count(*) FILTER (was_known AND is_renumbered) AS changed
    FROM channels
    UNION ALL
    SELECT 'dim_dates', ifnull(max(day) FILTER (is_old) - min(day) FILTER (is_old) + 1, 0),
           ifnull(max(day) - min(day) + 1, 0), 0
    FROM staged
    UNION ALL
    SELECT 'fct_messages', count(*) FILTER (is_old), count(*), count(*) FILTER (is_old AND is_renumbered) FROM facts
    UNION ALL
    SELECT 'fct_image_detections', count(*) FILTER (is_early), count(*),
           count(*) FILTER (is_early AND if(is_old, is_renumbered, channel_id IS NOT NULL OR day IS NOT NULL))
    FROM (SELECT *, detected_at < TIMESTAMPTZ '2025-02-01 00:00:00+00' AS is_early FROM raw_detections)
    LEFT JOIN facts ON id = message_id
)
SELECT model, rows_before, rows_after, rows_after - rows_before AS added, changed FROM counts
