-- Products shown by the same message, with their lift.
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY object_class) AS messages
    FROM (SELECT DISTINCT message_id, object_class FROM raw_detections)
)
SELECT a.object_class AS product_a, b.object_class AS product_b, count(*) AS together,
       a.messages AS messages_a, b.messages AS messages_b,
       count(*) * (SELECT count(DISTINCT message_id) FROM shown) / (a.messages * b.messages) AS lift
FROM shown AS a
JOIN shown AS b ON a.message_id = b.message_id AND a.object_class < b.object_class
GROUP BY product_a, product_b, messages_a, messages_b
