-- The results of every valid search request.
WITH searches AS (
    SELECT DISTINCT request_id, keyword, ifnull(row_limit, 20) AS wanted
    FROM report_requests
    WHERE report = 'search_messages' AND length(keyword) BETWEEN 2 AND 100 AND wanted BETWEEN 1 AND 100
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY date DESC NULLS FIRST, id DESC))::INT AS place,
       id AS message_id, channel, message AS text, date
FROM searches
JOIN raw_messages ON lower(message) LIKE '%' || lower(keyword) || '%' ESCAPE '\'
QUALIFY place <= wanted
