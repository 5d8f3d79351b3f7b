-- Messages with text or media, flagged for links, hashtags and mentions.
SELECT id, date, message AS message_text, from_id, chat_id, media, channel, file_path, loaded_at,
       ifnull(message, '') AS message_text_clean,
       contains(lower(message_text_clean), 'http') AS has_url,
       contains(message_text_clean, '#') AS has_hashtag,
       contains(message_text_clean, '@') AS has_mention
FROM raw_messages
WHERE message <> '' OR media
