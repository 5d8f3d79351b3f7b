-- The messages missing from a later visit that reached back beyond their date.
WITH last_sightings AS (
    SELECT channel, id, date, message, scraped_at AS last_seen_at
    FROM channel_feed
    QUALIFY row_number() OVER (PARTITION BY channel, id ORDER BY scraped_at DESC) = 1
), visits AS (
    SELECT channel, scraped_at AS missing_at, min(date) AS oldest FROM channel_feed GROUP BY ALL
)
SELECT * EXCLUDE oldest
FROM (
    SELECT last_sightings.*, missing_at, oldest
    FROM last_sightings
    JOIN visits ON visits.channel = last_sightings.channel AND missing_at > last_seen_at
    QUALIFY row_number() OVER (PARTITION BY visits.channel, id ORDER BY missing_at) = 1
)
WHERE oldest < date
