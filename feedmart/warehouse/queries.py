"""Predefined warehouse queries over a dataset directory. Tables are written to scratch storage."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedmart.functions.nulls import all_not_null
from feedmart.functions.times import timestamp_literal
from feedmart.plans import build
from feedmart.sources.dataset import read_input, create_scratch_store
from feedmart.sources.store import Store
from feedmart.storage import new_scratch_path
from feedmart.warehouse import assertions, audits, staging


def _create_raw_store(spark: SparkSession, data_dir: str) -> Store:
    return create_scratch_store(spark, data_dir, "raw_messages", "raw_detections")


def _create_message_models(spark: SparkSession, data_dir: str) -> build.Models:
    return build.Models(create_scratch_store(spark, data_dir, "raw_messages"))


def _publish_model(builder: build.Models, model_name: str) -> DataFrame:
    builder.write(model_name).publish()
    return builder[model_name]


def stage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the `stg_messages` view: non-empty messages with URL, hashtag and mention flags."""
    return _create_message_models(spark, data_dir).stg_messages


def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel dimension with its surrogate key."""
    return _publish_model(_create_message_models(spark, data_dir), "dim_channels")


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension covering the date range of the staged messages."""
    return _publish_model(_create_message_models(spark, data_dir), "dim_dates")


def fct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both dimensions and the message fact table that references them."""
    return _publish_model(_create_message_models(spark, data_dir), "fct_messages")


def fct_image_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detection fact table, taking its channel and date keys from the message fact table."""
    return _publish_model(
        build.Models(_create_raw_store(spark, data_dir)), "fct_image_detections"
    )


def warehouse_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model regardless of failures and return the results of all 24 assertions."""
    return build.build_warehouse(
        _create_raw_store(spark, data_dir), gate=False
    ).assertion_results(spark)


def assertion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages, chats and detections that violate an assertion."""
    staged_df = staging.stage_messages(read_input(spark, data_dir, "raw_messages"))
    return assertions.find_assertion_violations(
        staged_df, read_input(spark, data_dir, "raw_detections")
    )


def empty_message_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages excluded from the warehouse because they have neither text nor media."""
    return staging.find_empty_messages(read_input(spark, data_dir, "raw_messages"))


def build_warehouse_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-model results of gated builds on all messages and on those with a date, chat and channel."""
    messages = read_input(spark, data_dir, "raw_messages")
    detections = read_input(spark, data_dir, "raw_detections")

    def run_build(build_name: str, messages_df: DataFrame) -> DataFrame:
        store = Store(
            spark,
            new_scratch_path(spark, "store"),
            messages=messages_df,
            detections=detections,
        )
        return (
            build.build_warehouse(store)
            .model_results(spark)
            .select(lit(build_name).alias("build"), "*")
        )

    return run_build("all", messages).union(
        run_build("complete", messages.filter(all_not_null(*staging.REQUIRED_COLUMNS)))
    )


def build_warehouse_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse with invalid rows quarantined, then aggregate the published marts per chat."""
    store = _create_raw_store(spark, data_dir)
    build.build_with_quarantine(store).raise_if_failed()
    messages_by_channel = store.published("fct_messages").groupBy("channel_id")
    message_stats_df = messages_by_channel.agg(
        count("*").alias("messages"),
        F.min("date_id").alias("first_day"),
        F.max("date_id").alias("last_day"),
    )
    detections_by_channel = store.published("fct_image_detections").groupBy(
        "channel_id"
    )
    return (
        store.published("dim_channels")
        .join(message_stats_df, "channel_id")
        .join(
            detections_by_channel.agg(count("*").alias("detections")),
            "channel_id",
            "left",
        )
        .fillna(0, "detections")
        .select(
            "channel_id",
            "channel",
            "chat_id",
            "messages",
            "detections",
            "first_day",
            "last_day",
        )
    )


def build_warehouse_by_channel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the marts of a store keyed by (channel, id), then audit every message in them."""
    messages, detections = (
        read_input(spark, data_dir, name)
        for name in ("keyed_messages", "keyed_detections")
    )
    store = Store(
        spark,
        new_scratch_path(spark, "store"),
        ids_per_channel=True,
        messages=messages,
        detections=detections,
    )
    build.build_warehouse(store, gate=False)
    models = {
        "stg_messages": staging.stage_messages(messages),
        **store.published_together(*build.MARTS),
    }
    return audits.audit_messages(models, store.id_scope)


def rebuild_marts_safely(
    spark: SparkSession,
    data_dir: str,
    first_build: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish the marts as of `first_build`, rebuild them, and compare the published versions before and after."""
    store = _create_raw_store(spark, data_dir)
    cutoff = timestamp_literal(first_build)
    messages = store.raw_messages.read().filter(col("loaded_at") < cutoff)
    detections = store.raw_detections.read().filter(col("detected_at") < cutoff)
    build.Models(store, messages=messages, detections=detections).write(
        *build.MARTS
    ).publish()

    pending_build = build.Models(store).write(*build.MARTS)
    previous_marts = store.published_together(*build.MARTS)
    pending_build.publish()
    return audits.summarise_mart_changes(
        previous_marts, store.published_together(*build.MARTS)
    )
