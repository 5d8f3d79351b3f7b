-- The hundred newest messages that fit a keyword with wildcards.
SELECT (row_number() OVER (ORDER BY date DESC NULLS FIRST, id DESC))::INT AS place,
       id AS message_id, channel, message AS text, date
FROM raw_messages
WHERE lower(message) LIKE '%new%s_rum%'
QUALIFY place <= 100
