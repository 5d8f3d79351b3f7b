-- The message ids that more than one chat uses.
WITH uses AS (SELECT id, chat.id AS chat FROM channel_feed UNION SELECT id, chat_id FROM raw_messages)
SELECT id, count(chat) AS chats, chat_id AS stored_chat_id,
       min(chat) AS lowest_chat_id, max(chat) AS highest_chat_id
FROM uses
LEFT JOIN raw_messages USING (id)
GROUP BY id, chat_id
HAVING chats > 1
