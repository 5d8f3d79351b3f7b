-- The media messages without detections, each with its image.
WITH pending AS (
    SELECT id, channel, file_path, strftime(timezone('UTC', date), '%Y-%m-%d_%H-%M-%S') AS time_token
    FROM raw_messages
    ANTI JOIN raw_detections ON message_id = id
    WHERE media
), options AS (
    SELECT id, channel, time_token, min(direct.path) AS direct_path, min(named.path) AS named_path
    FROM pending
    LEFT JOIN media_files AS direct
        ON direct.path = file_path AND regexp_matches(direct.path, '(?i)\.(jpe?g|png|webp|bmp|tiff?)$')
    LEFT JOIN media_files AS named ON ends_with(named.path, '/' || channel || '/photo_' || time_token || '.jpg')
    GROUP BY ALL
)
SELECT id AS message_id, channel, time_token, ifnull(direct_path, named_path) AS image_path,
       CASE WHEN direct_path IS NOT NULL THEN 'direct'
            WHEN named_path IS NOT NULL THEN 'name'
            ELSE 'not_found' END AS found_by
FROM options
