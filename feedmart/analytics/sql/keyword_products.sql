-- The three products shown most often with each searched keyword.
-- uses: searched_keywords
WITH shown AS (
    SELECT keyword, id, object_class, count(DISTINCT id) OVER (PARTITION BY keyword) AS labelled
    FROM raw_messages
    JOIN raw_detections ON message_id = id
    JOIN searched_keywords ON contains(lower(message), keyword)
)
SELECT keyword,
       (row_number() OVER (PARTITION BY keyword ORDER BY count(DISTINCT id) DESC, object_class))::INT AS place,
       object_class AS product, count(DISTINCT id) AS messages, count(DISTINCT id) / labelled AS share
FROM shown
GROUP BY keyword, object_class, labelled
QUALIFY place <= 3
