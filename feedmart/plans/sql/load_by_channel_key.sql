-- The messages that the lake adds under the key (channel, id).
-- uses: compact_lake
SELECT id, date, message, from_id, chat_id, media, channel, file_path
FROM compact_lake
ANTI JOIN raw_messages USING (channel, id)
QUALIFY row_number() OVER (PARTITION BY channel, id ORDER BY file_path, element_no) = 1
