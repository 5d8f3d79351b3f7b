-- The messages that loading all visits without a cap adds, without the file that each came from.
-- uses: archive_full_visits
SELECT id, date, message, from_id, chat_id, media, channel, scrape_date
FROM archive_full_visits ANTI JOIN raw_messages USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_date, channel || '.json') = 1
