-- The periods of each chat's names. Rows of one period agree in the gap between two numberings.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY loaded_at, id) AS position,
           position - row_number() OVER (PARTITION BY chat_id, channel ORDER BY loaded_at, id) AS island
    FROM raw_messages
    WHERE chat_id IS NOT NULL AND channel IS NOT NULL
)
SELECT chat_id, (row_number() OVER periods)::INT AS period_no, channel, count(*) AS messages,
       min(loaded_at) AS valid_from, lead(min(loaded_at)) OVER periods AS valid_to
FROM numbered
GROUP BY chat_id, channel, island
WINDOW periods AS (PARTITION BY chat_id ORDER BY min(position))
