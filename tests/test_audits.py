"""Tests for the audit summary of mart changes after a rebuild."""

import pytest

from feedmart.plans.build import MARTS, Models
from feedmart.warehouse.audits import summarise_mart_changes
from tests.support import detection, message, sorted_tuples, table


@pytest.fixture
def build(spark, store):
    def build_marts(messages, detections):
        messages = table(spark, "raw_messages", messages)
        detections = table(spark, "raw_detections", detections)
        models = Models(store, messages=messages, detections=detections)
        return {name: models[name] for name in MARTS}

    return build_marts


def test_duplicate_keys_count_once_and_null_keys_match(build):
    base_messages = [message(1), message(1), message(None, channel=None, date=None)]
    base_detections = [
        detection(1),
        detection(1),
        detection(None, None, None),
        detection(3),
        detection(9),
    ]
    before = build(
        [*base_messages, message(2, message=None, media=True)], base_detections
    )
    after = build(
        [*base_messages, message(2, message="", media=True), message(3)],
        [*base_detections, detection(2)],
    )
    assert sorted_tuples(summarise_mart_changes(before, after)) == [
        ("dim_channels", 2, 2, 0, 0),
        ("dim_dates", 1, 1, 0, 0),
        ("fct_image_detections", 4, 5, 1, 1),
        ("fct_messages", 3, 4, 1, 1),
    ]
