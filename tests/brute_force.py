"""Row-by-row reference implementations of jobs that cannot be expressed in SQL. For small tables only."""

import hashlib
import math
from collections import defaultdict
from itertools import count

from tests import pictures

# Object classes in each image of the edge-case dataset, with their area in blocks (out of 64).
_SCENES = [{"cup": 16}, {"bottle": 25, "person": 9}, {}]
_SCENE_BY_IMAGE_BYTES = {
    encode(pictures.make_scene(**s)): s
    for s in _SCENES
    for encode in (pictures.jpeg, pictures.png)
}


def is_image(path):
    return path.lower().endswith(
        (".jpg", ".jpeg", ".png", ".webp", ".bmp", ".tif", ".tiff")
    )


def labels(content):
    """Return the expected (object_class, confidence, status) rows for a file in the edge-case dataset."""
    if content not in _SCENE_BY_IMAGE_BYTES:
        return [(None, None, "error")]
    detections = [
        (label, math.sqrt(blocks / 64), "ok")
        for label, blocks in _SCENE_BY_IMAGE_BYTES[content].items()
    ]
    return detections or [(None, None, "empty")]


def pending(messages, detections):
    labelled_ids = {row["message_id"] for row in detections}
    return [row for row in messages if row["media"] and row["id"] not in labelled_ids]


def enrich(message, files):
    """Return the expected (message_id, object_class, confidence, image_path, status) rows for one message."""
    path = message["file_path"]
    if not (path in files and is_image(path)):
        path = None
        if message["channel"] is not None and message["date"]:
            suffix = (
                f"/{message['channel']}/photo_{message['date']:%Y-%m-%d_%H-%M-%S}.jpg"
            )
            path = min(
                (candidate for candidate in files if candidate.endswith(suffix)),
                default=None,
            )
    detections = labels(files[path]) if path else [(None, None, "not_found")]
    return [
        (message["id"], label, confidence, path, status)
        for label, confidence, status in detections
    ]


def expected_snapshots(feed):
    """Return the expected messages for each (day, channel) snapshot, in file order."""
    messages_by_scrape = defaultdict(dict)
    for row in feed:
        messages_by_scrape[row["scraped_at"], row["channel"]][row["id"]] = row

    def newest_first_key(row):
        return -row["date"].timestamp() if row["date"] else math.inf, -row["id"]

    return {
        (scraped_at.date(), channel): sorted(
            messages_by_scrape[scraped_at, channel].values(), key=newest_first_key
        )[:1500]
        for scraped_at, channel in sorted(messages_by_scrape)
    }


def expected_saved_attachments(feed):
    """Return the expected report rows and file contents by path after saving a feed's attachments."""
    report_rows, files = [], {}
    for (day, channel), messages in expected_snapshots(feed).items():
        for row in messages:
            if row["media"] is None:
                continue
            name, content = row["media"]["file"], row["media"]["content"]
            if (
                not name
                or content is None
                or not (_is_valid_filename(name) and _is_valid_filename(channel))
            ):
                report_rows.append(
                    (
                        day,
                        channel,
                        row["id"],
                        "failed" if name else "no_file",
                        None,
                        None,
                        None,
                    )
                )
                continue
            ext_start = name.rindex(".") if "." in name else len(name)
            candidates = (
                f"{name[:ext_start]} ({number}){name[ext_start:]}" if number else name
                for number in count()
            )
            path = next(
                path
                for path in (f"{day}/{channel}/{candidate}" for candidate in candidates)
                if path not in files
            )
            files[path] = content
            report_rows.append(
                (
                    day,
                    channel,
                    row["id"],
                    "stored",
                    path,
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
            )
    return report_rows, files


def _is_valid_filename(name):
    return name.strip(".") and not set(name) & set("/\0") and len(name.encode()) <= 200


def kept_boxes(boxes, max_boxes):
    """Apply greedy per-class non-maximum suppression to one image's (class_id, score, x1, y1, x2, y2) boxes."""

    def iou(a, b):
        intersection = max(min(a[4], b[4]) - max(a[2], b[2]), 0) * max(
            min(a[5], b[5]) - max(a[3], b[3]), 0
        )
        return intersection / (
            sum((box[4] - box[2]) * (box[5] - box[3]) for box in (a, b)) - intersection
        )

    selected = []
    for box in sorted(set(boxes), key=lambda box: (-box[1], box)):
        if box[1] > 0.25 and all(
            other[0] != box[0] or iou(box, other) <= 0.7 for other in selected
        ):
            selected.append(box)
    return selected[:max_boxes]
