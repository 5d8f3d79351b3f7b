-- The raw messages after loading one day, without their load time.
-- uses: compact_lake
SELECT * EXCLUDE loaded_at FROM raw_messages
UNION ALL
SELECT id, date, message, from_id, chat_id, media, channel, file_path
FROM compact_lake
ANTI JOIN raw_messages USING (id)
WHERE scrape_date = DATE '2025-03-03'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, element_no) = 1
