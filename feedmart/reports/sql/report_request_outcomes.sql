-- The status code and limit of every logged request.
WITH judged AS (
    SELECT DISTINCT request_id, report, row_limit,
           CASE WHEN report NOT IN ('top_products', 'channel_activity', 'search_messages') THEN 404
                WHEN report = 'channel_activity'
                    THEN if(channel IN (SELECT channel FROM raw_messages), 200, 404)
                WHEN row_limit NOT BETWEEN 1 AND 100 THEN 422
                WHEN report = 'search_messages' AND ifnull(length(keyword), 0) NOT BETWEEN 2 AND 100 THEN 422
                ELSE 200 END AS status
    FROM report_requests
)
SELECT request_id, report, status,
       CASE WHEN status = 200 AND report <> 'channel_activity'
            THEN ifnull(row_limit, if(report = 'top_products', 10, 20)) END AS effective_limit
FROM judged
