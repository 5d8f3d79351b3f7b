"""Tests for the physical plan properties that determine whether a job scales."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when

from feedmart.frames import map_records
from feedmart.operators.joins import (
    anti_join_stored,
    broadcast_if_small,
    prepare_lookup,
    estimate_total_bytes,
)
from feedmart.plans.build import MARTS, Models
from feedmart.plans.collect import collect_media, filter_visits_by_day
from feedmart.ready_made import discover_queries
from feedmart.session import parallelism
from feedmart.sources.dataset import read_input
from feedmart.sources.feed import daily_snapshots, flatten_messages
from feedmart.sources.snapshots import (
    parse_snapshots,
    explode_snapshot_messages,
    parse_snapshot_path,
)
from feedmart.warehouse import marts
from feedmart.warehouse.staging import stage_messages
from tests.support import (
    at,
    detection,
    large_data_paths,
    message,
    count_scans_with_columns,
    settings,
    table,
    table_scans,
)

QUERIES = discover_queries()
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_activity_report_prunes_columns_and_pushes_down_channel_filter(
    spark, data_dir, plan
):
    plan_text = plan(QUERIES["channel_activity"](spark, data_dir))
    assert "EqualTo(channel,zelvoria_market)" in plan_text
    assert "ReadSchema: struct<date:timestamp,channel:string>" in plan_text


@pytest.mark.parametrize(
    "name", ["top_products", "search_messages", "search_messages_with_wildcards"]
)
def test_top_k_reports_avoid_global_sort(spark, data_dir, plan, name):
    plan_text = plan(QUERIES[name](spark, data_dir))
    assert "TakeOrderedAndProject" in plan_text
    assert not re.search("rangepartitioning|SinglePartition|regexp_replace", plan_text)


def test_snapshots_apply_limit_before_shuffle_and_prune_attachments(
    spark, data_dir, plan
):
    feed_df = filter_visits_by_day(
        read_input(spark, data_dir, "channel_feed"), at("2025-03-09").date()
    )
    plan_text = plan(daily_snapshots(flatten_messages(feed_df)))
    assert plan_text.count("Exchange") == 1
    assert plan_text.index("Exchange") < plan_text.index("1500, Partial")
    assert "GreaterThanOrEqual(scraped_at" in plan_text
    assert "content" not in plan_text


def test_collect_media_does_not_shuffle_attachment_bytes(
    spark, data_dir, media_lake, store, plan
):
    with patch(
        "feedmart.sources.media_lake.map_records", wraps=map_records
    ) as map_records_spy:
        collect_media(read_input(spark, data_dir, "channel_feed"), media_lake, store)
    naming_input_df, write_input_df = (
        call.args[0] for call in map_records_spy.call_args_list
    )
    assert "binary" not in naming_input_df.schema.simpleString()
    assert (
        "content" in write_input_df.columns
        and "Exchange hashpartitioning" not in plan(write_input_df)
    )


def test_incoming_id_range_is_pushed_down_to_table_scan(spark, data_dir, plan):
    plan_text = plan(
        anti_join_stored(
            spark.range(7, 10), read_input(spark, data_dir, "raw_messages"), ["id"]
        )
    )
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in plan_text


def test_merged_rows_are_filtered_to_incoming_keys_before_shuffle(spark, store, plan):
    versioned_table = store.versioned_table("ids", "id bigint", ["id"])
    for _ in range(2):
        versioned_table.merge(spark.range(20))
    plan_text = plan(versioned_table.with_counterparts(spark.range(7, 10))[1])
    assert plan_text.index("Exchange hashpartitioning") < plan_text.index("LeftSemi")
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in plan_text


def test_insert_only_table_is_read_without_shuffle(spark, store, plan):
    versioned_table = store.versioned_table(
        "ids", "id bigint", ["id"], insert_only=True
    )
    versioned_table.merge(spark.range(2))
    versioned_table.merge(spark.range(2, 5))
    assert "Exchange" not in plan(versioned_table.read())
    assert versioned_table.read().count() == 5


def test_lake_files_are_parsed_once_in_jvm(spark, data_dir, plan):
    files_df = read_input(spark, data_dir, "message_files").withColumns(
        parse_snapshot_path(col("path"))
    )
    plan_text = plan(explode_snapshot_messages(parse_snapshots(files_df)))
    assert plan_text.count("from_json(ArrayType(ArrayType(VariantType") == 1
    assert not re.search("Python|Arrow|Exchange", plan_text)


def test_message_facts_avoid_shuffle_when_channels_can_be_broadcast(
    spark, data_dir, store, plan
):
    staged_df = stage_messages(read_input(spark, data_dir, "raw_messages"))
    dimensions = [
        store.publish(build.__name__, build(staged_df))
        for build in (marts.dim_channels, marts.dim_dates)
    ]
    assert "Exchange hashpartitioning" not in plan(
        marts.fct_messages(staged_df, *dimensions)
    )
    with large_data_paths(spark):
        assert "SortMergeJoin" in plan(marts.fct_messages(staged_df, *dimensions))


@pytest.mark.parametrize(
    ("fact", "column"),
    [("fct_messages", "media"), ("fct_image_detections", "confidence")],
)
def test_data_quality_checks_scan_fact_table_twice(spark, store, fact, column):
    messages_df = table(spark, "raw_messages", [message(1)])
    detections_df = table(spark, "raw_detections", [detection(1)])
    builder = Models(store, messages=messages_df, detections=detections_df)
    builder.write(*MARTS)
    with table_scans(spark) as scans:
        builder.failure_counts(fact).collect()
    assert count_scans_with_columns(scans, column) == 2


@pytest.mark.parametrize(
    ("names", "joins"), [([], 0), (["alpha", "alpha", "", None], 1)]
)
def test_build_estimates_channel_dimension_size_during_write(
    spark, store, names, joins
):
    builder = Models(
        store,
        messages=table(
            spark, "raw_messages", [message(1, channel=name) for name in names]
        ),
    )
    with table_scans(spark) as scans, patch.object(
        marts, "broadcast_if_small", wraps=broadcast_if_small
    ) as broadcast_spy:
        builder.write("fct_messages")
    assert count_scans_with_columns(scans, "channel_id", "chat_id") == joins
    lookup_df, size_bytes = broadcast_spy.call_args.args
    assert (
        lookup_df.count(),
        lookup_df.agg(estimate_total_bytes(lookup_df)).first()[0],
    ) == (len(set(names)), size_bytes)


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, plan):
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") < 1000, col("id")).otherwise(0)
    )
    with large_data_paths(spark), settings(spark, SMALL_PARTITION_CONF):
        joined_df = skewed_df.join(
            prepare_lookup(skewed_df.groupBy("key").count()), "key", "left"
        )
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan(joined_df)


def test_detection_facts_use_skew_join_for_message_with_many_detections(spark, plan):
    message_exprs = ("id AS message_id", "1 AS channel_id", "current_date() AS date_id")
    detection_exprs = (
        "if(id < 1000, id, 0) AS message_id",
        "'cup' AS object_class",
        "1 / (id + 1) AS confidence",
    )
    facts_df = marts.fct_image_detections(
        spark.range(0, 90_000, 1, 8).selectExpr(*detection_exprs),
        spark.range(1000).selectExpr(*message_exprs),
    )
    with large_data_paths(spark), settings(spark, SMALL_PARTITION_CONF):
        assert facts_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan(facts_df)


def test_small_path_list_is_read_with_full_parallelism(spark, media_lake):
    paths_df = spark.range(100).selectExpr("string(id) AS path").distinct()
    with settings(spark, {"spark.sql.shuffle.partitions": str(parallelism(spark))}):
        assert media_lake.contents(paths_df).rdd.getNumPartitions() == parallelism(
            spark
        )
