-- Every array element of the snapshot files, with the first thing that is wrong with it.
-- uses: lake_files
WITH elements AS (
    SELECT * EXCLUDE items, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS element_no
    FROM lake_files
    WHERE channel IS NOT NULL
), typed AS (
    SELECT *,
           if(json_type(item, '$.id') LIKE '%BIGINT', try_cast(item ->> 'id' AS BIGINT), NULL) AS id,
           if(regexp_matches(item ->> 'date', '^\d{4}-\d\d-\d\d'),
              try_cast(item ->> 'date' AS TIMESTAMPTZ), NULL) AS date,
           if(json_type(item, '$.message') = 'VARCHAR', item ->> 'message', NULL) AS message,
           if(json_type(item, '$.from_id') LIKE '%BIGINT', try_cast(item ->> 'from_id' AS BIGINT), NULL)
               AS from_id,
           if(json_type(item, '$.chat_id') LIKE '%BIGINT', try_cast(item ->> 'chat_id' AS BIGINT), NULL)
               AS chat_id,
           if(json_type(item, '$.media') = 'BOOLEAN', (item ->> 'media') = 'true', NULL) AS media
    FROM elements
)
SELECT * EXCLUDE item,
       CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 1
            WHEN id IS NULL THEN 2
            WHEN date IS NULL AND json_type(item, '$.date') IS DISTINCT FROM 'NULL' THEN 3
            WHEN message IS NULL AND json_type(item, '$.message') <> 'NULL'
              OR from_id IS NULL AND json_type(item, '$.from_id') <> 'NULL'
              OR chat_id IS NULL AND json_type(item, '$.chat_id') <> 'NULL'
              OR media IS NULL AND json_type(item, '$.media') <> 'NULL' THEN 4 END AS fault
FROM typed
