-- The messages added when lake files are loaded in order of arrival.
-- uses: compact_lake
SELECT id, date, message, from_id, chat_id, media, channel, file_path
FROM compact_lake
JOIN message_files ON path = file_path
ANTI JOIN raw_messages USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at, path, element_no) = 1
