-- Every message that holds one of two phrases, taken literally.
SELECT phrase, id AS message_id, channel, message AS text, date
FROM (SELECT *, unnest(['50%', 'sale_50']) AS phrase FROM raw_messages)
WHERE contains(lower(message), phrase)
