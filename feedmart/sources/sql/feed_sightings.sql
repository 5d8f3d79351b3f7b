-- The feed without repeats, with each message's position in its visit, newest first.
SELECT *, timezone('UTC', scraped_at)::DATE AS scrape_date,
       (row_number() OVER (PARTITION BY channel, scraped_at ORDER BY date DESC NULLS LAST, id DESC) - 1)::INT
           AS element_no
FROM (SELECT DISTINCT * FROM channel_feed)
