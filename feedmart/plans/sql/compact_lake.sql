-- Every element of every accepted lake file.
-- uses: lake_elements
SELECT path AS file_path, element_no, scrape_date, channel, id, date, message, from_id, chat_id, media
FROM lake_elements
QUALIFY count(fault) OVER (PARTITION BY path) = 0
