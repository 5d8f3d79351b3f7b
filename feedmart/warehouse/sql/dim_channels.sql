-- The channel dimension, without its build time.
-- uses: stage_messages
SELECT row_number() OVER (ORDER BY channel NULLS LAST, chat_id NULLS LAST) AS channel_id, channel, chat_id
FROM stage_messages
GROUP BY channel, chat_id
