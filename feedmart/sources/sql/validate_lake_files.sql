-- Whether each file of the message lake can be loaded.
-- uses: lake_files, lake_elements
SELECT path, scrape_date, channel,
       CASE WHEN channel IS NULL THEN 'ignored'
            WHEN items IS NULL THEN 'not_array'
            ELSE ifnull(['not_array', 'bad_id', 'bad_date', 'bad_field'][fault], 'ok') END AS status,
       if(status = 'ok', len(items), NULL) AS elements
FROM lake_files
LEFT JOIN (SELECT path, min(fault) AS fault FROM lake_elements GROUP BY path) USING (path)
