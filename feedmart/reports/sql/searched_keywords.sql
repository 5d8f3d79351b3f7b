-- The distinct lower-cased keywords of a valid length that were searched for.
SELECT DISTINCT lower(keyword) AS keyword
FROM report_requests
WHERE report = 'search_messages' AND length(report_requests.keyword) BETWEEN 2 AND 100
