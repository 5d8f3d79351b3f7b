-- The ten object classes detected most often.
SELECT (row_number() OVER (ORDER BY count(*) DESC, object_class))::INT AS place,
       object_class AS product, count(*) AS mentions
FROM raw_detections
GROUP BY object_class
QUALIFY place <= 10
