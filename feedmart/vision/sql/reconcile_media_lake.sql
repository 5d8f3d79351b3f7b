-- Per media file, the messages that point to it and the earlier file that it repeats.
WITH pointers AS (
    SELECT id, file_path,
           '/' || channel || strftime(timezone('UTC', date), '/photo_%Y-%m-%d_%H-%M-%S.jpg') AS ending
    FROM raw_messages
    WHERE media
), files AS (
    SELECT path, octet_length(content) AS size_bytes,
           nullif(min(path) OVER (PARTITION BY path[strpos(path, '/') + 1:], content), path) AS copy_of
    FROM media_files
)
SELECT path, size_bytes, count(id) AS messages, copy_of
FROM files
LEFT JOIN pointers ON path = file_path OR ends_with(path, ending)
GROUP BY ALL
