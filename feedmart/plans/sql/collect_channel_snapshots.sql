-- The elements of the snapshot files that the feed gives.
-- uses: daily_snapshots
SELECT scrape_date, channel, element_no, id, date, message,
       from_id.user_id AS from_id, chat.id AS chat_id, media IS NOT NULL AS media
FROM daily_snapshots
