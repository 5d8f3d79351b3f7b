"""End-to-end tests on a hand-written two-day data lake, from raw files to reports. All messages are synthetic."""

import json
from datetime import date

import pytest

from feedmart.plans.build import (
    BuildFailedError,
    build_warehouse,
    build_with_quarantine,
    register_catalog,
)
from feedmart.plans.enrich import enrich_images
from feedmart.plans.load import load_day, load_days
from feedmart.reports import core
from feedmart.sources.media_lake import MediaLake
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.store import Store
from feedmart.vision.detectors import FunctionDetector
from feedmart.vision.lookup import get_pending_messages
from tests import pictures
from tests.support import (
    at,
    detection,
    message,
    sorted_tuples,
    table,
    collect_tuples,
    values,
)

SNAPSHOTS = {
    "2025-01-02/alpha.json": [
        (
            6,
            "2025-01-01T10:00:00+00:00",
            "Paracetamol 50% off https://x.example #deal @shop",
            100,
            True,
        ),
        (5, "2025-01-01T10:00:00+00:00", "", 100, True),
        (4, "2025-01-01T08:30:00+00:00", "PARACETAMOL 500mg", 100, False),
        (3, "2025-01-01T01:00:00+03:00", "መድሃኒት info@x.example", 100, False),
        (2, "2024-12-29T09:00:00+00:00", " ", 100, False),
        (1, "2024-12-27T09:00:00+00:00", None, 100, False),
    ],
    "2025-01-02/beta.json": [
        (9, "2025-01-02T00:00:00+00:00", "cream", 200, True),
        (8, "2025-01-01T23:59:59+00:00", None, 200, True),
        (7, "2024-12-31T12:00:00+00:00", "", 200, None),
        (6, "2024-12-31T11:00:00+00:00", "same id as alpha", 200, False),
    ],
    "2025-01-03/alpha.json": [
        (11, "2025-01-03T01:00:00+00:00", "video", 100, True),
        (10, "2025-01-02T15:00:00+00:00", "broken photo", 100, True),
        (6, "2025-01-01T10:00:00+00:00", "edited", 100, True),
    ],
}
# The stub detector uses each image's width in pixels as the lookup key for its detections.
PICTURE_WIDTHS = {
    "2025-01-02/alpha/photo_2025-01-01_10-00-00.jpg": 1,
    "2025-01-03/alpha/photo_2025-01-01_10-00-00.jpg": 1,
    "2025-01-02/alpha/photo_2025-01-01_10-00-00 (1).jpg": 2,
    "2025-01-02/beta/photo_2025-01-01_23-59-59.jpg": 3,
    "2025-01-02/beta/photo_2025-01-02_00-00-00.jpg": 4,
    "2025-01-03/alpha/photo_2025-01-02_15-00-00.jpg": 5,
    "2025-01-03/alpha/clip.mp4": 2,
}
BUILT_AT = at("2025-01-03T04:00")


def make_stub_detector():
    detections_by_width = {
        1: [("bottle", 0.875), ("bottle", 0.875), ("bottle", 0.5), ("person", 0.75)],
        2: [("book", 0.5)],
        3: [("person", 0.625), ("cup", 0.375)],
        4: [],
    }
    return FunctionDetector(lambda: lambda pixels: detections_by_width[pixels.shape[1]])


@pytest.fixture(scope="module")
def lakes(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lakes")
    fields = ("id", "date", "message", "chat_id", "media")
    files = {
        f"media/{path}": pictures.png(pictures.make_scene()[:, :width])
        for path, width in PICTURE_WIDTHS.items()
    }
    for path, rows in SNAPSHOTS.items():
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        files[f"messages/{path}"] = json.dumps(
            records, ensure_ascii=False, indent=2
        ).encode()
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return MessageLake(spark, str(root / "messages")), MediaLake(
        spark, str(root / "media")
    )


@pytest.fixture(scope="module")
def loaded(spark, lakes, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    for day in (2, 3):
        load_day(lakes[0], store, date(2025, 1, day))
    return store


@pytest.fixture(scope="module")
def enrichment(loaded, lakes):
    return enrich_images(loaded, lakes[1], make_stub_detector())


@pytest.fixture(scope="module")
def build(loaded, enrichment):
    return build_warehouse(loaded, built_at=BUILT_AT)


@pytest.fixture
def dirty(spark, loaded, enrichment, tmp_path):
    """Return a store with the loaded data plus a null date, a null chat ID, a renamed chat and an orphan detection."""
    store = Store(
        spark,
        str(tmp_path),
        messages=loaded.raw_messages.read(),
        detections=loaded.raw_detections.read(),
    )
    dirty_messages = [
        message(
            12, date=None, message="paracetamol undated", chat_id=300, channel="gamma"
        ),
        message(13, date=at("2025-01-02T05:00"), chat_id=None, channel="gamma"),
        message(14, date=at("2025-01-04T06:00"), channel="renamed"),
    ]
    store.raw_messages.append(table(spark, "raw_messages", dirty_messages))
    store.raw_detections.append(table(spark, "raw_detections", [detection(99)]))
    return store


def test_load_deduplicates_by_id_keeping_first_row(loaded, lakes):
    messages_df = loaded.raw_messages.read()
    assert values(messages_df, "id") == list(range(1, 12))
    assert collect_tuples(messages_df.filter("id = 6"), "channel", "file_path") == [
        ("alpha", "2025-01-02/alpha.json")
    ]
    assert load_days(lakes[0], loaded).counts == {
        "files": 3,
        "rejected": 0,
        "offered": 13,
        "inserted": 0,
    }


def test_enrichment_inserts_detections_and_leaves_unlabelled_messages_pending(
    loaded, lakes, enrichment
):
    outcomes_df = enrichment.outcomes.select(
        "message_id", "status", "image_path"
    ).distinct()
    assert sorted_tuples(outcomes_df) == [
        (5, "ok", "2025-01-02/alpha/photo_2025-01-01_10-00-00.jpg"),
        (6, "ok", "2025-01-02/alpha/photo_2025-01-01_10-00-00.jpg"),
        (8, "ok", "2025-01-02/beta/photo_2025-01-01_23-59-59.jpg"),
        (9, "empty", "2025-01-02/beta/photo_2025-01-02_00-00-00.jpg"),
        (10, "error", "2025-01-03/alpha/photo_2025-01-02_15-00-00.jpg"),
        (11, "not_found", None),
    ]
    assert enrichment.counts == {
        "offered": 10,
        "inserted": 8,
        "not_found": 1,
        "error": 1,
        "empty": 1,
    }
    pending_df = get_pending_messages(
        loaded.raw_messages.read(), loaded.raw_detections.read()
    )
    assert values(pending_df, "message_id") == [9, 10, 11]
    assert enrich_images(loaded, lakes[1], make_stub_detector()).counts["inserted"] == 0


def test_warehouse_passes_all_assertions(build):
    assert len(build.assertions) == 24
    assert build.has_passed()
    assert [outcome["row_count"] for outcome in build.outcomes()] == [9, 2, 6, 9, 8]


def test_dimensions_and_flags(loaded, build):
    channels = sorted_tuples(loaded.published("dim_channels"))
    assert channels == [
        (1, "alpha", 100, BUILT_AT, BUILT_AT),
        (2, "beta", 200, BUILT_AT, BUILT_AT),
    ]
    sunday_row = sorted_tuples(loaded.published("dim_dates"))[0]
    assert sunday_row[:8] == (
        date(2024, 12, 29),
        2024,
        12,
        29,
        20241229,
        "Sunday   ",
        0,
        "December ",
    )
    assert sunday_row[8:12] == (
        date(2024, 12, 23),
        date(2024, 12, 1),
        date(2024, 10, 1),
        date(2024, 1, 1),
    )
    facts_df = loaded.published("fct_messages")
    flagged_ids = [
        values(facts_df.filter(flag), "message_id")
        for flag in ("has_url", "has_hashtag", "has_mention")
    ]
    assert flagged_ids == [[6], [6], [3, 6]]


def test_reports(loaded, enrichment):
    messages_df = loaded.raw_messages.read()
    products = collect_tuples(core.top_products(loaded.raw_detections.read()))
    assert products == [(1, "bottle", 4), (2, "person", 3), (3, "cup", 1)]
    daily_counts = [
        (day.day, count)
        for day, count in collect_tuples(core.channel_activity(messages_df, "alpha"))
    ]
    assert daily_counts == [(27, 1), (29, 1), (31, 1), (1, 3), (2, 1), (3, 1)]
    assert values(
        core.channel_activity(messages_df, "alpha", grain="timestamp"), "messages"
    ) == [1] * 6 + [2]
    assert collect_tuples(
        core.search_messages(messages_df, "paracetamol"), "message_id"
    ) == [(6,), (4,)]
    assert collect_tuples(core.search_messages(messages_df, "50%"), "message_id") == [
        (6,),
        (4,),
    ]
    assert collect_tuples(
        core.search_messages(messages_df, "50%", literal=True), "message_id"
    ) == [(6,)]


def test_register_catalog_makes_warehouse_queryable_with_sql(spark, loaded, build):
    for _ in range(2):
        register_catalog(loaded, "walkthrough")
    channel_counts_df = spark.sql(
        "SELECT channel, count(*) FROM walkthrough.fct_image_detections "
        "JOIN walkthrough.dim_channels USING (channel_id) GROUP BY channel"
    )
    assert sorted_tuples(channel_counts_df) == [("alpha", 6), ("beta", 2)]
    assert spark.table("walkthrough.stg_messages").count() == 9


def test_ids_per_channel_keeps_messages_with_same_id_in_different_channels(
    spark, lakes, tmp_path
):
    store = Store(spark, str(tmp_path), ids_per_channel=True)
    assert load_days(lakes[0], store).counts["inserted"] == 12
    enrich_images(store, lakes[1], make_stub_detector())
    assert build_warehouse(store).has_passed()
    assert values(
        store.published("fct_messages").filter("message_id = 6"), "channel"
    ) == ["alpha", "beta"]
    assert values(
        store.published("fct_image_detections").filter("message_id = 6"), "channel_id"
    ) == [1, 1, 1]


def test_dirty_data_fails_seven_assertions(dirty):
    result = build_warehouse(dirty, gate=False)
    assert sorted_tuples(
        dirty.published("assertion_results").filter("NOT passed").drop("passed")
    ) == [
        ("dim_channels", "not_null", "chat_id", 1),
        ("dim_channels", "unique", "chat_id", 1),
        ("fct_image_detections", "not_null", "channel_id", 1),
        ("fct_image_detections", "not_null", "date_id", 1),
        ("fct_image_detections", "relationships", "message_id", 1),
        ("stg_messages", "not_null", "chat_id", 1),
        ("stg_messages", "not_null", "date", 1),
    ]
    with pytest.raises(BuildFailedError, match="stg_messages.date not_null: 1"):
        result.raise_if_failed()
    assert collect_tuples(
        core.search_messages(dirty.raw_messages.read(), "paracetamol"), "message_id"
    ) == [(12,), (6,), (4,)]


def test_gated_build_does_not_overwrite_tables_of_skipped_models(spark, store):
    store.raw_messages.append(table(spark, "raw_messages", [message(1)]))
    build_warehouse(store).raise_if_failed()
    store.raw_messages.append(
        table(
            spark,
            "raw_messages",
            [message(2, channel="renamed", date=at("2025-01-05"))],
        )
    )
    statuses = [outcome["status"] for outcome in build_warehouse(store).outcomes()]
    assert statuses == ["passed", "failed", "passed", "skipped", "skipped"]
    assert store.published("dim_dates").count() == 5
    assert values(store.published("fct_messages"), "message_id") == [1]


def test_build_with_quarantine_passes_on_dirty_data(spark, dirty):
    dirty.raw_detections.append(table(spark, "raw_detections", [detection(12)]))
    assert build_with_quarantine(dirty).has_passed()
    quarantined = sorted_tuples(dirty.published("quarantined_messages"), "id", "reason")
    assert quarantined == [(12, "null_date"), (13, "null_chat_id")]
    quarantined = sorted_tuples(
        dirty.published("quarantined_detections"), "message_id", "reason"
    )
    assert quarantined == [(12, "message_quarantined"), (99, "no_staged_message")]
    assert values(dirty.published("dim_channels"), "channel") == ["beta", "renamed"]
