-- The names and chats that are linked to each other, at any distance.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT channel, chat_id FROM raw_messages WHERE channel IS NOT NULL AND chat_id IS NOT NULL
), reach (chat_id, other) AS (
    SELECT chat_id, chat_id FROM pairs
    UNION
    SELECT reach.chat_id, far.chat_id
    FROM reach
    JOIN pairs AS near ON near.chat_id = reach.other
    JOIN pairs AS far ON far.channel = near.channel
)
SELECT *, count(DISTINCT channel) OVER (PARTITION BY group_id) AS group_names,
       count(DISTINCT chat_id) OVER (PARTITION BY group_id) AS group_chats
FROM (SELECT channel, chat_id, min(other) AS group_id FROM pairs JOIN reach USING (chat_id) GROUP BY ALL)
