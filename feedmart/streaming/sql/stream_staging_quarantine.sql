-- The outcomes of staging per load day.
SELECT timezone('UTC', loaded_at)::DATE AS load_day,
       CASE WHEN (message <> '' OR media) IS NOT TRUE THEN 'dropped'
            WHEN date IS NULL THEN 'null_date'
            WHEN chat_id IS NULL THEN 'null_chat_id'
            WHEN channel IS NULL THEN 'null_channel'
            ELSE 'staged' END AS outcome,
       count(*) AS messages
FROM raw_messages
GROUP BY ALL
