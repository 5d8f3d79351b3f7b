-- The versions of each message's text. Sightings of one version agree in the gap between two numberings.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY channel, id ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY channel, id, message ORDER BY scraped_at) AS island
    FROM (SELECT DISTINCT channel, id, scraped_at, message FROM channel_feed)
)
SELECT channel, id, (row_number() OVER versions)::INT AS version_no, message, count(*) AS sightings,
       min(scraped_at) AS valid_from, lead(min(scraped_at)) OVER versions AS valid_to
FROM numbered
GROUP BY channel, id, message, island
WINDOW versions AS (PARTITION BY channel, id ORDER BY min(scraped_at))
