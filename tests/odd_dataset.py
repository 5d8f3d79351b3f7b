"""Generate a small synthetic edge-case dataset with nulls, ties, duplicates, special characters and one hot key."""

import json
from datetime import timedelta, timezone
from random import Random

from feedmart import schemas
from tests import pictures
from tests.support import at, table

HOT_CHANNEL = "zelvoria_market"
CHANNELS = [
    *[HOT_CHANNEL] * 9,
    *(
        "Zelvoria_Market",
        "alpha",
        "beta",
        "Crème 100%",
        "a+b.v2",
        "_hidden",
        ".dot",
        "a:b",
        "50%25",
        "x[1]{*}",
    ),
    *("ｚ", "😀", "line\nbreak", "back\\slash", "twice.json"),
]
PATH_UNSAFE_CHANNELS = ["", "..", "up/down", "nul\0", "ü" * 300]
WORDS = [
    *(
        "cream",
        "CREAM",
        "Crème",
        "new",
        "serum",
        "50%",
        "500mg",
        "sale_50",
        "saleX50",
        "a\\b",
        "gel%",
        "💊",
    ),
    *(
        "#deal",
        "#Deal#ዋጋ",
        "#",
        "@alpha",
        "(@BETA)",
        "@zelvoria_market",
        "@stranger",
        "info@x.example",
        "\n",
    ),
    *(
        "HTTPS://Shop.example./p",
        "http://shop.example:80",
        "http://",
        "http://...",
        "httpd",
        '"quoted"',
    ),
]
KEYWORDS = [
    *(
        "cream",
        "CREAM",
        "50%",
        "50\\%",
        "s_rum",
        "new%cream",
        "%%",
        "___",
        "gel\\",
        "\\serum",
        "a\\\\b",
    ),
    *("💊 ", "💊", "#deal", "(@b", "x", "", None, "long" * 30, "nothing like it"),
]
PRICES = [
    *(
        "",
        "",
        " Price: 1,200",
        " PRICE:7.50.",
        " price: ask, price:  30,",
        " price: 30",
        " price: 0 price: 5",
    ),
    *(" price: 1000000000", " price:\t9", " price: ٣", f" price: {'9' * 400}"),
]
START_TIME = at("2024-11-20T00:00")
HOT_MESSAGE_ID = 7


def write_empty_dataset(spark, output_dir):
    _write_tables(spark, output_dir, dict.fromkeys(schemas.INPUT_SCHEMAS, []))


def write_edge_case_dataset(spark, output_dir, seed=1):
    rng = Random(seed)
    messages = _messages(rng)
    tables = {
        "raw_messages": messages,
        "raw_detections": _detections(rng, messages),
        "channel_feed": _generate_feed(rng, messages),
        "message_files": _generate_message_files(rng),
        "media_files": _generate_media_files(rng, messages),
        "detector_boxes": _generate_boxes(rng),
        "detector_classes": pictures.CLASSES,
        "report_requests": _generate_requests(rng),
        **_generate_channel_keyed_tables(rng, messages),
    }
    for row in messages:
        if row["message"] and row["message"].strip():
            row["message"] += rng.choice(PRICES)
    _write_tables(spark, output_dir, tables)


def _write_tables(spark, output_dir, tables):
    for name, records in tables.items():
        table(spark, name, records).repartition(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _random_text(rng):
    return rng.choice(
        [None, "", " ", *[" ".join(rng.choices(WORDS, k=rng.randint(1, 6)))] * 9]
    )


def _random_posting_time(rng):
    day = rng.choice([rng.randrange(100), 45, 46, 90])
    minutes = rng.choice([0, 30, 60, 91, 600, 1439])
    return START_TIME + timedelta(
        days=day, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, 500_000])
    )


def _messages(rng):
    rows = []
    for message_id in {HOT_MESSAGE_ID, -5, 2**62, *rng.sample(range(900), 500)}:
        posted_at = _random_posting_time(rng)
        channel = rng.choice(CHANNELS + PATH_UNSAFE_CHANNELS)
        rows.append(
            {
                "id": message_id,
                "date": _maybe_null(rng, posted_at),
                "message": _random_text(rng),
                "from_id": rng.choice([None, *range(5)]),
                "chat_id": _maybe_null(
                    rng, 100 + len(channel) * 2 + rng.choice([0] * 9 + [2])
                ),
                "media": _maybe_null(rng, rng.random() < 0.6),
                "channel": _maybe_null(rng, channel),
                "file_path": rng.choice(
                    [None, "2025-01-01/alpha.json", "old/scan.PNG", "gone.jpg", "a.txt"]
                ),
                "loaded_at": posted_at.replace(hour=2, minute=0)
                + timedelta(days=rng.choice([0, 1, 2, 40])),
            }
        )
    return rows


def _detections(rng, messages):
    loaded_at = {row["id"]: row["loaded_at"] for row in messages}
    delays = [
        timedelta(days=days, microseconds=micros)
        for days in (0, 3, 7)
        for micros in (-1, 0, 1)
    ]
    detection_times = {}
    for _ in range(900):
        message_id = rng.choice(
            [HOT_MESSAGE_ID, rng.randrange(900), rng.randrange(200)]
        )
        label = rng.choice(
            [*pictures.PALETTE, "Cup", "cup ", "", "ｚ", "😀", *"abcdef"]
        )
        confidence = rng.choice(
            [0.25, 0.3, 0.35, 0.7, 1.5, float("inf"), *[rng.random()] * 4]
        )
        detection_times[message_id, label, confidence] = loaded_at.get(
            message_id, START_TIME
        ) + rng.choice(delays)
    detection_times[HOT_MESSAGE_ID, "cup", float("nan")] = START_TIME
    return [
        {
            "message_id": message_id,
            "object_class": label,
            "confidence": confidence,
            "detected_at": detected_at,
        }
        for (message_id, label, confidence), detected_at in detection_times.items()
    ]


def _generate_channel_keyed_tables(rng, messages):
    messages_by_key = {(row["channel"] or "", row["id"] % 40): row for row in messages}
    detection_keys = {
        (rng.choice(CHANNELS), rng.randrange(45), rng.choice("ab"), 0.5)
        for _ in range(400)
    }
    key_columns = ("channel", "message_id", "object_class", "confidence")
    return {
        "keyed_messages": [
            {**row, "channel": channel, "id": message_id}
            for (channel, message_id), row in messages_by_key.items()
        ],
        "keyed_detections": [
            dict(zip(key_columns, key, strict=True), detected_at=START_TIME)
            for key in sorted(detection_keys)
        ],
    }


def _generate_feed(rng, messages):
    scrape_times = [
        at("2025-03-08T02:00") + timedelta(hours=hours) for hours in (0, 5, 24, 30)
    ]
    existing_posts = {
        (row["channel"], row["id"]): row
        for row in rng.sample(messages, 60)
        if row["channel"]
    }
    new_posts = {
        (rng.choice(CHANNELS + PATH_UNSAFE_CHANNELS), rng.randrange(850, 1000)): {
            "date": _maybe_null(rng, _random_posting_time(rng)),
            "message": _random_text(rng),
        }
        for _ in range(120)
    }
    rows = []
    for (channel, message_id), post in (existing_posts | new_posts).items():
        filename = f"photo_{post['date'] or START_TIME:%Y-%m-%d_%H-%M-%S}.jpg"
        for scraped_at in rng.sample(scrape_times, rng.randint(1, 4)):
            attachment = {
                "kind": "photo",
                "file": rng.choice(
                    [
                        filename,
                        filename,
                        "a.jpg",
                        "a (1).jpg",
                        "plain",
                        ".rc",
                        "",
                        None,
                        "../x",
                        "..",
                    ]
                ),
                "content": _maybe_null(
                    rng, rng.choice([b"", pictures.png(pictures.make_scene(cup=16))])
                ),
            }
            row = {
                "channel": channel,
                "id": message_id,
                "date": _maybe_null(rng, post["date"]),
                "message": rng.choice(
                    [post["message"], post["message"], _random_text(rng)]
                ),
                "from_id": rng.choice([None, {"user_id": 5}, {"channel_id": 9}]),
                "chat": rng.choice([None, {"id": None}, {"id": 100}, {"id": 130}]),
                "media": rng.choice([None, {}, attachment, attachment]),
                "scraped_at": scraped_at,
            }
            rows += [row] * rng.choice([1, 1, 3])
    return rows


def _generate_message_files(rng):
    def generate_record():
        tz = timezone(timedelta(minutes=rng.choice([0, 180, -330])))
        optional_fields = {
            "message": _random_text(rng),
            "chat_id": _maybe_null(rng, 100),
            "media": True,
            "views": [1],
        }
        return {
            "id": rng.randrange(850, 1050),
            "date": _maybe_null(
                rng, _random_posting_time(rng).astimezone(tz).isoformat()
            ),
            **dict(rng.sample(list(optional_fields.items()), 3)),
        }

    invalid_records = [
        None,
        3,
        {"date": None},
        {"id": 2**63, "date": None},
        {"id": 1},
        {"id": 1, "date": None, "media": 1},
    ]
    paths = [
        f"2025-03-0{day}/{channel}.json"
        for day in (2, 3, 4)
        for channel in dict.fromkeys(CHANNELS)
    ]
    nonstandard_paths = [
        "2025-03-03/a.JSON",
        "2025-03-03/old/a.json",
        "2025-03-03/.json",
        "2025-02-30/a.json",
        "a.json",
    ]
    rows = []
    for path in paths + nonstandard_paths:
        records = [generate_record() for _ in range(rng.randrange(12))]
        valid_content = json.dumps(
            records, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2])
        )
        invalid_content = rng.choice(
            [
                "",
                valid_content[:-1],
                "{}",
                *[json.dumps([*records, rng.choice(invalid_records)])] * 4,
            ]
        )
        modified_at = at("2025-03-03T02:00") + timedelta(
            days=rng.randrange(3), microseconds=rng.randrange(2)
        )
        rows.append(
            {
                "path": path,
                "modified_at": modified_at,
                "content": rng.choice([valid_content, valid_content, invalid_content]),
            }
        )
    return rows


def _generate_media_files(rng, messages):
    scenes = [
        pictures.make_scene(cup=16),
        pictures.make_scene(bottle=25, person=9),
        pictures.make_scene(),
    ]
    contents = [b"", b"<html>", *map(pictures.jpeg, scenes), *map(pictures.png, scenes)]
    paths = {
        "old/scan.PNG",
        "a.txt",
        "top.jpg",
        "2025-02-30/alpha/.png",
        "2025-01-01/deep/er/x.tar.TIFF",
    }
    for row in rng.sample(messages, 200):
        if row["date"] and row["channel"] in [*CHANNELS, "up/down"]:
            filename = f"photo_{row['date']:%Y-%m-%d_%H-%M-%S}{rng.choice(['.jpg'] * 4 + [' (1).jpg', '.JPG'])}"
            paths |= {
                f"2025-02-2{day}/{row['channel']}/{filename}"
                for day in rng.choices(range(3, 7), k=2)
            }
    modification_times = [
        at("2025-02-24T02:00"),
        at("2025-02-25T00:00"),
        at("2025-02-26T02:00"),
    ]
    return [
        {
            "path": path,
            "modified_at": rng.choice(modification_times),
            "content": rng.choice(contents),
        }
        for path in sorted(paths)
    ]


def _generate_boxes(rng):
    rows = []
    for _ in range(300):
        x, y = rng.randrange(4), rng.randrange(3)
        row = {
            "message_id": rng.choice(
                [HOT_MESSAGE_ID, rng.randrange(12), rng.randrange(12)]
            ),
            "class_id": rng.choice([0, 2, 99]),
            "score": rng.choice(
                [None, float("nan"), 0.25, 0.3, 0.7, 0.7, rng.random()]
            ),
            "x1": x,
            "y1": y,
            "x2": x + rng.choice([0, 7, 10, 10]),
            "y2": y + 10,
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_requests(rng):
    rows = []
    for request_id in range(150):
        row = {
            "request_id": request_id,
            "requested_at": START_TIME,
            "report": rng.choice(
                ["top_products", "channel_activity", "Search", *["search_messages"] * 4]
            ),
            "channel": rng.choice([None, "unknown", "ALPHA", *CHANNELS]),
            "keyword": rng.choice(KEYWORDS),
            "row_limit": rng.choice([None, None, 0, 1, 7, 100, 101]),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows
