"""Declared schemas of the input tables."""

RAW_MESSAGES_SCHEMA = (
    "id bigint, date timestamp, message string, from_id bigint, chat_id bigint, media boolean, "
    "channel string, file_path string, loaded_at timestamp"
)
RAW_DETECTIONS_SCHEMA = (
    "message_id bigint, object_class string, confidence double, detected_at timestamp"
)
CHANNEL_FEED_SCHEMA = (
    "channel string, id bigint, date timestamp, message string, "
    "from_id struct<user_id: bigint, channel_id: bigint>, chat struct<id: bigint>, "
    "media struct<kind: string, file: string, content: binary>, scraped_at timestamp"
)
MESSAGE_FILES_SCHEMA = "path string, modified_at timestamp, content string"
MEDIA_FILES_SCHEMA = "path string, modified_at timestamp, content binary"
DETECTOR_BOXES_SCHEMA = (
    "message_id bigint, class_id bigint, score double, x1 int, y1 int, x2 int, y2 int"
)
DETECTOR_CLASSES_SCHEMA = "class_id bigint, label string, red int, green int, blue int"
REPORT_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, report string, channel string, keyword string, row_limit int"

INPUT_SCHEMAS = {
    "raw_messages": RAW_MESSAGES_SCHEMA,
    "raw_detections": RAW_DETECTIONS_SCHEMA,
    "channel_feed": CHANNEL_FEED_SCHEMA,
    "message_files": MESSAGE_FILES_SCHEMA,
    "media_files": MEDIA_FILES_SCHEMA,
    "detector_boxes": DETECTOR_BOXES_SCHEMA,
    "detector_classes": DETECTOR_CLASSES_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
    "keyed_messages": RAW_MESSAGES_SCHEMA,
    "keyed_detections": f"{RAW_DETECTIONS_SCHEMA}, channel string",
}
