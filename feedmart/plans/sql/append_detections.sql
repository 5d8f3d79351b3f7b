-- The raw detections after the selected boxes are stored, without their time.
-- uses: select_detector_boxes
SELECT message_id, object_class, confidence, bool_and(is_new) AS is_new
FROM (
    SELECT message_id, object_class, confidence, false AS is_new FROM raw_detections
    UNION ALL
    SELECT message_id, label, score, true FROM select_detector_boxes JOIN detector_classes USING (class_id)
)
GROUP BY message_id, object_class, confidence
