-- The twenty newest messages that hold a keyword.
SELECT (row_number() OVER (ORDER BY date DESC NULLS FIRST, id DESC))::INT AS place,
       id AS message_id, channel, message AS text, date
FROM raw_messages
WHERE contains(lower(message), 'cream')
QUALIFY place <= 20
