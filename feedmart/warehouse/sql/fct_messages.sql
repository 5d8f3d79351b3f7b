-- The message facts, without their build time.
-- uses: stage_messages, dim_channels
SELECT id AS message_id, channel_id, timezone('UTC', date)::DATE AS date_id, message_text, media,
       has_url, has_hashtag, has_mention, date_id AS message_date
FROM stage_messages
LEFT JOIN dim_channels USING (channel, chat_id)
