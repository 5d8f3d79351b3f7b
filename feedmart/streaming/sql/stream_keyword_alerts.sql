-- The first sighting in which each message holds each searched keyword.
-- uses: searched_keywords
SELECT keyword, channel, id, min(scraped_at) AS alerted_at, arg_min(message, scraped_at) AS message
FROM channel_feed
JOIN searched_keywords ON contains(lower(message), keyword)
GROUP BY keyword, channel, id
