-- All messages of each channel's last visit of each day.
-- uses: feed_sightings
SELECT scrape_date, channel, id, date, message,
       from_id.user_id AS from_id, chat.id AS chat_id, media IS NOT NULL AS media
FROM feed_sightings
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY channel, scrape_date)
