-- The stored messages with the feed's latest sightings merged in.
WITH latest AS (
    SELECT channel, id, date, message, media IS NOT NULL AS media
    FROM channel_feed
    QUALIFY row_number() OVER (PARTITION BY channel, id ORDER BY scraped_at DESC) = 1
)
SELECT channel, id,
       if(stored.id IS NULL, latest.date, stored.date) AS date,
       if(latest.id IS NULL, stored.message, latest.message) AS message,
       if(latest.id IS NULL, stored.media, latest.media) AS media,
       CASE WHEN stored.id IS NULL THEN 'inserted'
            WHEN latest.id IS NULL THEN 'unchanged'
            WHEN latest.message IS DISTINCT FROM stored.message OR latest.media IS DISTINCT FROM stored.media
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM raw_messages AS stored
FULL JOIN latest USING (channel, id)
