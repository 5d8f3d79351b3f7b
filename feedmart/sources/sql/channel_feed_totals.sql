-- Per visit, the messages available and those that the cap lets through.
-- uses: feed_sightings
SELECT channel, scraped_at, count(*) AS available,
       count(*) FILTER (element_no < 1500) AS saved,
       count(*) FILTER (element_no >= 1500) AS missed,
       count(media) FILTER (element_no < 1500) AS with_media,
       min(date) FILTER (element_no < 1500) AS oldest_saved
FROM feed_sightings
GROUP BY channel, scraped_at
