-- Labelled and waiting media messages per channel and month.
SELECT channel, date_trunc('month', timezone('UTC', date))::DATE AS month_start, count(*) AS media_messages,
       count(*) FILTER (found > 0) AS labelled, count(*) FILTER (found = 0) AS pending,
       sum(found)::BIGINT AS detections, max(found) AS most_detections, avg((found > 0)::INT) AS coverage
FROM (SELECT *, (SELECT count(*) FROM raw_detections WHERE message_id = id) AS found FROM raw_messages)
WHERE media
GROUP BY ALL
