-- Each message of a store keyed by channel and id, with its dimension keys, detections and failed assertions.
WITH staged AS (
    SELECT * FROM keyed_messages WHERE message <> '' OR media
), channels AS (
    SELECT channel, chat_id, row_number() OVER (ORDER BY channel NULLS LAST, chat_id NULLS LAST) AS channel_id
    FROM staged GROUP BY channel, chat_id
), facts AS (
    SELECT channel, id AS message_id, channel_id, timezone('UTC', date)::DATE AS date_id, true AS is_fact
    FROM staged LEFT JOIN channels USING (channel, chat_id)
), found AS (
    SELECT channel, message_id, count(*) AS boxes FROM keyed_detections GROUP BY channel, message_id
)
SELECT channel, message_id, ifnull(is_fact, false) AS staged, channel_id, date_id, ifnull(boxes, 0) AS detections,
       if(is_fact, ((channel_id IS NULL)::INT + (date_id IS NULL)::INT) * (1 + detections), 3 * detections) AS failures
FROM facts FULL JOIN found USING (channel, message_id)
