-- The files of the message lake with what their path names and, if they hold an array, its elements.
WITH named AS (
    SELECT *, regexp_extract(path, '^(\d{4}-\d\d-\d\d)/([^/]+)\.json$', ['day', 'name']) AS pieces
    FROM message_files
)
SELECT path, modified_at, try_cast(pieces.day AS DATE) AS scrape_date,
       if(scrape_date IS NOT NULL, pieces.name, NULL) AS channel,
       CASE WHEN json_type(try_cast(content AS JSON)) = 'ARRAY' THEN json_extract(content, '$[*]') END AS items
FROM named
