-- The holes in each chat's run of ids.
SELECT chat_id, lag(id) OVER by_id + 1 AS first_missing, id - 1 AS last_missing,
       id - first_missing AS missing_ids, lag(date) OVER by_id AS date_before, date AS date_after
FROM raw_messages
WHERE chat_id IS NOT NULL
WINDOW by_id AS (PARTITION BY chat_id ORDER BY id)
QUALIFY missing_ids > 0
