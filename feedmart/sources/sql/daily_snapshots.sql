-- The newest 1,500 messages of each channel's last visit of each day.
-- uses: feed_sightings
SELECT *
FROM feed_sightings
WHERE element_no < 1500
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY channel, scrape_date)
