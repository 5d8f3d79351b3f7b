-- The channel dimension built at the start of 2025 and extended once afterwards.
-- uses: stage_messages
SELECT row_number() OVER (ORDER BY is_new, channel NULLS LAST, chat_id NULLS LAST) AS channel_id, *
FROM (
    SELECT channel, chat_id, min(loaded_at) >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS is_new
    FROM stage_messages
    GROUP BY channel, chat_id
)
