-- Greedy non-maximum suppression, one candidate per message and step.
WITH RECURSIVE candidates AS (
    SELECT *, {class_id: class_id, x1: x1::DOUBLE, y1: y1::DOUBLE, x2: x2::DOUBLE, y2: y2::DOUBLE} AS box,
           row_number() OVER (PARTITION BY message_id ORDER BY score DESC, class_id, x1, y1, x2, y2) AS step
    FROM (SELECT DISTINCT * FROM detector_boxes)
    WHERE score > 0.25 AND NOT isnan(score) AND x2 > x1 AND y2 > y1
), walk AS (
    SELECT message_id, step, true AS is_kept, [box] AS kept FROM candidates WHERE step = 1
    UNION ALL
    SELECT message_id, step, is_free, if(is_free, list_append(kept, box), kept)
    FROM (
        SELECT candidates.message_id, candidates.step, box, kept,
               [{shared: greatest(least(k.x2, box.x2) - greatest(k.x1, box.x1), 0)
                       * greatest(least(k.y2, box.y2) - greatest(k.y1, box.y1), 0),
                 areas: (k.x2 - k.x1) * (k.y2 - k.y1) + (box.x2 - box.x1) * (box.y2 - box.y1)}
                FOR k IN kept IF k.class_id = box.class_id] AS rivals,
               len([r FOR r IN rivals IF r.shared / (r.areas - r.shared) > 0.7]) = 0 AS is_free
        FROM walk
        JOIN candidates ON candidates.message_id = walk.message_id AND candidates.step = walk.step + 1
    )
)
SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY step))::INT AS box_no,
       class_id, score, x1, y1, x2, y2
FROM candidates
JOIN walk USING (message_id, step)
WHERE is_kept
QUALIFY box_no <= 300
