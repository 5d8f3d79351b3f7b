-- What becomes of the elements of each lake file when all days are loaded.
-- uses: compact_lake, validate_lake_files
WITH fates AS (
    SELECT offer.file_path AS path,
           CASE WHEN stored.id IS NULL AND row_number() OVER rivals = 1 THEN 'inserted'
                WHEN offer.channel = if(stored.id IS NULL, first(offer.channel) OVER rivals, stored.channel)
                    THEN 'repeated'
                ELSE 'collided' END AS fate
    FROM compact_lake AS offer
    LEFT JOIN raw_messages AS stored ON stored.id = offer.id
    WINDOW rivals AS (PARTITION BY offer.id ORDER BY offer.file_path, offer.element_no)
)
SELECT path, status = 'ok' AS accepted, count(fate) AS offered,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'collided') AS collided
FROM validate_lake_files
LEFT JOIN fates USING (path)
WHERE status <> 'ignored'
GROUP BY path, status
